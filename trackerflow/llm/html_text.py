"""Main text of web pages through wrappers inferred from pages of the same host.

A wrapper is a regular expression over tokens that describes all pages of a
host without alternatives.  Pages are read as streams of block starts, texts
and block ends, and aligned with the wrapper one by one.  A token that only
some pages have becomes optional, one that recurs, or swaps places with others,
becomes a repeated group, and texts that differ become one slot.  Texts that
most pages share are tokens of their own: the template.  Wrappers can be
aligned with each other too, in any order, so many tasks infer one host's.

The block with most text in slots is where the host puts its articles;
``article`` and ``main`` elements are a hint for it.  Headings of the template
that lead to a slot there belong to the article, as in "Ingredients".
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.session import stored

COPIES = 3  # fewest pages that show a line to be constant
HEAVY = 0.6  # share of a host's changing text that its main branch holds at least
FAIR = 0.2  # share of it from which on announced articles are the main branch

# elements that end a line of text
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
# elements that never hold text of the article
SILENT = frozenset("aside button canvas dialog footer form iframe menu nav object search select svg title".split())
MARKED = ("article", "main")  # elements that announce an article
ANNOUNCED = re.compile("/(article|main)(/|$)")  # places inside them
RARE = 100  # a block on fewer than one in so many pages of its host is read as part of the block around it
SALTS = 64  # tasks that align the wrappers of one host before the last one does
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
TITLES = ("caption", "dt", "legend", "summary", "th")  # elements that name the text beside them
# parts of class names, ids and roles that mark text around the article
AROUND = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "complementary consent disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promoted related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
DEPTH = 300  # blocks nested deeper are read as parts of the block at this depth

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"<>]*"|'[^'<>]*'|=\s*"[^"]*"|=\s*'[^']*'|[^<>"'])*+)["']?[^<>]*>|<[!?/][^<>]*>|[^<]+|<""",
    re.S | re.I)
ABSENT = re.compile(r"(?<![\w-])(?:has|with|no|without)-[\w-]+")  # "has-sidebar" tells of a neighbour, not of the block
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    """A block element: ``items`` are its texts and blocks in page order."""

    kind: str
    silent: bool = False
    items: list = field(default_factory=list)
    size: int = 0  # characters of text inside
    articles: int = 0  # announced articles inside

    @property
    def tag(self) -> str:
        return self.kind.split(".")[0]


def read_page(page: str) -> Block:
    """The tree of block elements of a page, however broken its markup is."""
    root = Block("html")
    stack, text, hidden = [root], [], None

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            stack[-1].items.append(line)

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            if not token[0].startswith("<") or token[0] == "<":
                if hidden is None:
                    text.append(token[0])
            continue
        name, closing = name.lower(), bool(token[2])
        if hidden is not None:  # inside an inline element without text of the article
            if closing and name == hidden:
                hidden = None
            continue
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            if name in SILENT and not closing and not token[4].endswith("/"):
                hidden = name
            continue
        end_line()
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].kind.split(".")[0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        closes = CLOSES.get(name, set()) | {"p"}
        while len(stack) > 1 and stack[-1].kind.split(".")[0] in closes:
            stack.pop()
        marks = " ".join("".join(m) for m in MARKS.findall(token[4])).lower() if token[4] else ""
        inside = any(b.kind.split(".")[0] in ("article", "main") for b in stack)
        words = set(re.split(r"[^a-z]+", ABSENT.sub("", marks)))
        silent = name in SILENT or not AROUND.isdisjoint(words) or (not inside and (name == "header" or "header" in words))
        block = Block(f"{name}.{marks}" if marks else name, silent and name not in ("html", "body", "main"))
        stack[-1].items.append(block)
        if name != "hr" and len(stack) < DEPTH:
            stack.append(block)
    end_line()
    measure(root)
    hear(root, root)
    return root


def measure(block: Block) -> None:
    """Set ``size`` and ``articles`` of a block and all blocks inside."""
    for item in block.items:
        if isinstance(item, str):
            block.size += len(item)
        else:
            measure(item)
            block.size += item.size
            block.articles += item.articles + (item.tag in MARKED)


def hear(block: Block, page: Block) -> None:
    """Let silent blocks speak that wrap the article; the blocks inside are judged one by one.

    A form or a block with a telling class wraps it when an announced article
    is inside, or most text of a page that announces none.  Elements such as
    ``aside`` must hold all announced articles, as they may hold teasers.
    """
    for item in block.items:
        if isinstance(item, Block):
            if item.silent:
                loose = item.tag == "form" or item.tag not in SILENT
                wraps = item.articles > 0 and (loose or item.articles == page.articles)
                most = loose and (not page.articles or item.tag in MARKED) and 2 * item.size > page.size
                item.silent = not (wraps or most)
            hear(item, page)


class Token(NamedTuple):
    """A block's start, its end (without a name), or a text with its ``line``."""

    name: str
    place: str
    line: str | None = None


def tokens(block: Block, place: str = "") -> Iterator[Token]:
    """The tokens of a page outside silent blocks, in page order.

    A place names the blocks around a text that have a class, id or role or
    announce an article, from the outermost on; only these have tokens of their
    own.  Numbers in names, and all names of announced articles, don't count, as
    they often differ from page to page.
    """
    for item in block.items:
        if isinstance(item, str):
            yield Token(block.tag, place, item)
        elif not item.silent:
            marks = item.kind[len(item.tag) + 1:]
            if marks or item.tag in MARKED:
                name = item.tag if item.tag in MARKED else f"{item.tag}-{zlib.crc32(re.sub('[0-9]+', '0', marks).encode()):08x}"
                inner = f"{place}/{name}"
                yield Token(name, inner)
                yield from tokens(item, inner)
                yield Token("", inner)
            else:
                yield from tokens(item, place)


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def line_key(place: str, line: str) -> int:
    return digest(f"{place}\n{line}")


def announced(place: str) -> bool:
    return ANNOUNCED.search(place) is not None


STREAM = pa.list_(pa.struct({"name": pa.string(), "place": pa.int64(), "line": pa.int64(), "size": pa.int32(), "first": pa.bool_()}))


def summary(page: str) -> dict:
    """The token stream of a page, with digests for its places and lines.

    ``body`` is the key of the longest line, in the announced article if there
    is one.  Copies of an article share it, even if they aren't quite equal.
    ``first`` marks the first of equal lines or blocks at a place.
    """
    stream, met, longest = [], set(), (False, 0, "")
    for name, place, line in tokens(read_page(page)):
        spot = digest(place), None if line is None else line_key(place, line)
        stream.append({"name": name, "place": spot[0], "line": spot[1], "size": len(line or ""), "first": spot not in met})
        met.add(spot)
        if line:
            longest = max(longest, (announced(place), len(line), line))
    return {"body": line_key("", longest[2]), "stream": stream}


@dataclass
class Part:
    """A token of a wrapper, with the tokens inside if it is a block."""

    times: int = 0  # how often pages have it
    holders: int = 0  # how many of the blocks around have it
    size: int = 0  # characters of the texts in a slot
    parts: dict[str, Part] = field(default_factory=dict)
    order: set[tuple[str, str]] = field(default_factory=set)  # names of parts that follow each other

    def add_page(self, stream: list[dict], template: set[int], places: set[int]) -> None:
        """Align a page's tokens with this wrapper.

        Texts of the ``template`` are tokens that tell their text; all others
        match the slot of their element.  Blocks outside ``places`` have no token.
        """
        self.times += 1
        self.holders += 1
        stack = [(self, {})]
        for token in stream:
            around, met = stack[-1]
            if token["line"] is None and token["place"] not in places:
                continue
            if not token["name"]:
                stack.pop()
                continue
            name = token["name"]
            if token["line"] is not None:
                name += f" {token['line']}" if token["line"] in template else " *"
            part = around.parts.setdefault(name, Part())
            part.times += 1
            if met:
                around.order.add((next(reversed(met)), name))
            part.holders += met.pop(name, 1)
            met[name] = 0  # the latest stands at the end
            if token["line"] is None:
                stack.append((part, {}))
            elif name.endswith("*"):
                part.size += token["size"]

    def add(self, other: Part) -> None:
        """Align another wrapper of the host with this one."""
        self.times += other.times
        self.holders += other.holders
        self.size += other.size
        self.order |= other.order
        for name, part in other.parts.items():
            self.parts.setdefault(name, Part()).add(part)

    def groups(self) -> list[list[str]]:
        """The parts inside in page order; those that may follow each other both ways form one group."""
        names = sorted(self.parts)
        bit = {name: 1 << k for k, name in enumerate(names)}
        after = dict(bit)
        for one, next_one in self.order:
            after[one] |= bit[next_one]
        for middle in names:
            for name in names:
                if after[name] & bit[middle]:
                    after[name] |= after[middle]
        found = {}
        for name in names:
            found.setdefault(after[name], []).append(name)
        return [found[reach] for reach in sorted(found, key=lambda reach: (-reach.bit_count(), reach))]

    def expression(self) -> str:
        """The wrapper as a regular expression: ``*`` is a slot, ``?`` optional, ``+`` repeated."""
        def one(name: str, grouped: bool) -> str:
            part = self.parts[name]
            inside = f"{name}({part.expression()})" if part.parts else name.replace(" ", ":")
            return inside + "+" * (part.times > part.holders and not grouped) + "?" * (part.holders < self.times or grouped)

        return " ".join(one(group[0], False) if len(group) == 1 else f"({' '.join(one(name, True) for name in group)})+"
                        for group in self.groups())

    def text_size(self, place: str = "", only_announced: bool = False) -> int:
        """Characters in all slots, or in those of announced articles."""
        total = self.size if not only_announced or announced(place) else 0
        for name, part in self.parts.items():
            total += part.text_size(place if " " in name else f"{place}/{name}", only_announced)
        return total

    def main_place(self) -> str:
        """The innermost place that holds most of the text in slots."""
        place, block, least = "", self, HEAVY * self.text_size()
        while True:
            inner = [(name, part) for name, part in block.parts.items() if " " not in name and part.text_size() >= least]
            if not inner or not least:
                return place
            name, block = max(inner, key=lambda found: (found[1].text_size(), found[0]))
            place += f"/{name}"

    def template(self, followed: bool = False) -> Iterator[int]:
        """Keys of the texts that pages share, without headings that lead to a slot.

        ``followed`` tells whether a slot may come after this block.
        """
        def leads(name: str, next_one: str) -> bool:
            tag, next_tag = name.split()[0], next_one.split()[0]
            return self.parts[next_one].text_size() > 0 and (next_tag not in HEADINGS or next_tag > tag)

        nexts = {}
        for name, next_one in self.order:
            nexts.setdefault(name, []).append(next_one)
        slots = any(name.endswith(" *") for name in self.parts)
        for name, part in self.parts.items():
            tag, _, line = name.partition(" ")
            if not line:
                yield from part.template(followed or any(self.parts[n].text_size() for n in nexts.get(name, ())))
            elif line != "*":
                heading = tag in HEADINGS and (any(leads(name, n) for n in nexts[name]) if name in nexts else followed)
                if not heading and not (tag in TITLES and slots):
                    yield int(line)

    def to_json(self) -> str:
        return json.dumps(self.to_list(), separators=(",", ":"))

    def to_list(self) -> list:
        return [self.times, self.holders, self.size, {name: part.to_list() for name, part in self.parts.items()}, sorted(self.order)]

    @classmethod
    def of_list(cls, made: list) -> Part:
        times, holders, size, parts, order = made
        return cls(times, holders, size, {name: cls.of_list(part) for name, part in parts.items()}, {tuple(pair) for pair in order})


def main_text(page: str, wrapper: dict) -> str:
    """The article of a page: the texts in its host's main place that aren't part of the template, in page order."""
    found = [t for t in tokens(read_page(page)) if t.line is not None]
    main = wrapper["main"]
    branch = [t for t in found if (announced(t.place) if main is None else f"{t.place}/".startswith(f"{main}/"))] or found
    return "\n".join(t.line for t in branch if line_key(t.place, t.line) not in wrapper["template"])


def frequent_tokens(pages: DataFrame) -> DataFrame:
    """``host, template, places``: texts and blocks that many pages of a host share.

    A text belongs to the template if at least ``COPIES`` pages and more than
    half of the pages with its place have it there.  Both lists are bounded by
    the size of a page, as each of their places is on one page in ``RARE``.
    """
    of_page = pages.select("host", F.explode(F.filter("stream", lambda t: t.first)).alias("t"))
    counts = of_page.groupBy("host", "t.place", "t.line").agg(F.count(F.lit(1)).alias("n"))
    root = F.lit(digest("")).alias("place")  # no token starts it
    every = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    places = (counts.where("line is null").select("host", "place", F.col("n").alias("pages"))
              .unionByName(every.select("host", root, F.col("all_pages").alias("pages")))
              .join(every, "host").where(F.col("pages") * RARE >= F.col("all_pages")))
    shared = (counts.where(F.col("line").isNotNull() & (F.col("n") >= COPIES)).join(places, ["host", "place"]).where("2 * n > pages")
              .groupBy("host").agg(F.collect_list("line").alias("template")))
    return places.groupBy("host").agg(F.collect_list("place").alias("places")).join(shared, "host", "left")


def align_wrappers(wrappers: DataFrame) -> DataFrame:
    """``host, wrapper``: one wrapper for each host of each partition, from the wrappers there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return one_per_host((host, Part.of_list(json.loads(made))) for batch in batches
                            for host, made in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()))

    return wrappers.sortWithinPartitions("host").mapInArrow(run, "host string, wrapper string")


def one_per_host(made: Iterable[tuple[str, Part]]) -> Iterator[pa.RecordBatch]:
    """Align wrappers that come sorted by host; only one host's is held at a time."""
    current, wrapper = None, None
    for host, part in made:
        if host != current:
            if wrapper:
                yield pa.record_batch({"host": [current], "wrapper": [wrapper.to_json()]})
            current, wrapper = host, Part()
        wrapper.add(part)
    if wrapper:
        yield pa.record_batch({"host": [current], "wrapper": [wrapper.to_json()]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: one wrapper per host, from all of its pages; see ``Part``.

    Pages with copies of one article count once.  Each task aligns its pages of
    a host, then up to ``SALTS`` tasks and at last one align these wrappers, so
    no task handles all pages of a host.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [summary(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("host"), pa.array([m["body"] for m in made], pa.int64()),
                                   pa.array([m["stream"] for m in made], STREAM)], names=["host", "body", "stream"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple[str, Part]]:
            for batch in batches:
                for row in range(batch.num_rows):
                    host, stream, places, template = (batch[name][row].as_py() for name in ("host", "stream", "places", "template"))
                    part = Part()
                    part.add_page(stream, set(template or ()), set(places))
                    yield host, part

        return one_per_host(made())

    streams = pages.where("html is not null").select("host", "html").mapInArrow(
        read, "host string, body long, stream array<struct<name string, place long, line long, size int, first boolean>>")
    different = stored(streams.groupBy("host", "body").agg(F.min_by("stream", F.xxhash64("stream")).alias("stream")), "streams")
    frequent = stored(frequent_tokens(different), "frequent-tokens")
    parts = (different.join(frequent, "host").select("host", "stream", "places", "template").sortWithinPartitions("host")
             .mapInArrow(align, "host string, wrapper string").withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS))))
    return align_wrappers(align_wrappers(parts.repartition("host", "salt").drop("salt")).repartition("host"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns ``page_id, url, text, n_chars``, one row per input row.  Each block
    of the article is one line with single spaces.  A page without an article,
    and null or empty HTML, has an empty text.  Pages whose address is null or
    names no host share one wrapper.  Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host.alias("host"))

    @F.arrow_udf("string")
    def rules(wrapper_column: pa.Array) -> pa.Array:
        found = []
        for made in wrapper_column.to_pylist():
            wrapper = Part.of_list(json.loads(made))
            hinted = wrapper.text_size(only_announced=True) > FAIR * wrapper.text_size()
            found.append(json.dumps({"template": sorted(wrapper.template()), "main": None if hinted else wrapper.main_place()}))
        return pa.array(found, pa.string())

    wrappers = stored(infer_wrappers(rows).select("host", rules("wrapper").alias("rules")), "wrappers")

    @F.arrow_udf("string")
    def text(html_column: pa.Array, rules_column: pa.Array) -> pa.Array:
        read = {None: {"template": [], "main": ""}}
        for made in rules_column.unique().to_pylist():
            if made is not None:
                read[made] = json.loads(made)
                read[made]["template"] = set(read[made]["template"])
        return pa.array([main_text(page or "", read[made]) for page, made in
                         zip(html_column.to_pylist(), rules_column.to_pylist())], pa.string())

    return (rows.join(wrappers, "host", "left").withColumn("text", text("html", "rules"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
