"""Packing token sequences without padding by cutting documents into powers of two.

A document of 1,300 tokens becomes pieces of 1,024, 256, 16 and 4.  Every piece
is a sequence of its own whose length is a power of two, and sequences of one
length form a bucket.  A batch from a bucket needs no padding, and no sequence
crosses documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackerflow.llm.words import small_batches

END = 0  # the id that closes every document
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
# how byte-level tokenizers split a text before merging
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteEncoder:
    """Token ids of texts under a byte-level tokenizer file.

    tiktoken merges the same byte pairs several times faster than the tokenizers
    library.  It takes the texts when the file splits them by the usual pattern
    and numbers its tokens in the order of the merges, so that ids can't differ.
    The tokenizers library encodes the others, and texts that hold a special
    token or a run of white space too long for tiktoken's pattern.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        model, split = content["model"], content["pre_tokenizer"] or {}
        vocab = {token: number for token, number in model["vocab"].items() if token not in self.special}
        merged = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model.get("merges", [])]
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                 and not content["normalizer"] and merged == list(range(256, len(vocab))))
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=byte_ranks(vocab), special_tokens={}) if plain else None

    def encode(self, text: str) -> np.ndarray:
        if self.fast and not any(token in text for token in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # the pattern gives up on very long runs of white space
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def byte_ranks(vocab: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes: printable bytes stand for themselves in the file, the others for U+0100 onwards."""
    hidden = [b for b in range(256) if chr(b) not in vocab]
    byte = {chr(b): b for b in range(256) if chr(b) in vocab} | {chr(256 + n): b for n, b in enumerate(hidden)}
    return {bytes(byte[char] for char in token): number for token, number in vocab.items()}


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteEncoder:
    """The encoder of this Python worker, which serves all its tasks."""
    return ByteEncoder(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, in falling order, that add up to ``tokens``; none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One training sequence per row: a piece of a document whose length is a power of two.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    ``ids`` are packed little-endian unsigned 32-bit token ids, ``start`` counts
    the document's ids before the piece and ``doc_tokens`` all of its ids, the
    closing one included.  ``tokenizer`` is the path of a byte-level tokenizer
    file that every executor can read, and ``longest`` a power of two.  A null
    or empty text is the closing id alone.  Rows that repeat an id are packed
    one by one.  Other columns are ignored.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in small_batches(batches, "text", 2 << 20):
            rows, starts, lengths, pieces, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), END).astype("<u4").tobytes()
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    totals.append(len(ids) // 4)
                    start += length
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                                   pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
                                  names=["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, PIECES).withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, so that a batch reads sequences of one length."""
    sequences.write.partitionBy("length").parquet(path)
