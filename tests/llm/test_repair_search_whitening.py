"""Conversation repair, passage search and whitening against direct computations, on rows made for the tests."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackerflow.llm import conversation_repair, phrase_index, whitening

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost and letters of the best repair of (role, text, fault) rows, by searching all states in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, row, role = heapq.heappop(heap)
        if (row, role) in done:
            continue
        done.add((row, role))
        if row == len(rows) and role in ("", "a"):
            return cost, letters
        for new in "ua":
            if new in FOLLOWS[role]:
                heapq.heappush(heap, (cost + 3, letters + "I", row, new))
        if row < len(rows):
            old, _, fault = rows[row]
            heapq.heappush(heap, (cost + 4, letters + "D", row + 1, role))
            if fault < 2:
                if old and old[0] in FOLLOWS[role]:
                    heapq.heappush(heap, (cost + 3 * fault, letters + "K", row + 1, old[0]))
                for new in "ua":
                    if new in FOLLOWS[role]:
                        heapq.heappush(heap, (cost + 3 + 3 * fault, letters + "R", row + 1, new))


def judged(rows):
    """Rows with their faults: 3 blank, 2 duplicate, 1 truncated."""
    seen, out = set(), []
    for role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = 3 if not ink else 2 if (role, text) in seen else int(ink[-1] not in ".!?")
        seen.add((role, text))
        out.append((role or "", text or "", fault))
    return out


@pytest.fixture(scope="module")
def chats():
    """Invented chats with wrong roles, blank, repeated and cut turns; the last one has long runs."""
    rng = random.Random(4)
    made = {k: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                 rng.choice(["Hi.", "Yes!", "No?", "And then", f"Turn {rng.random()}.", f"Turn {rng.random()}.", "", " \n", None]))
                for _ in range(rng.randint(1, 9))] for k in range(150)}
    made[500] = [("user", f"Question {k}?") for k in range(700)] + [("assistant", "So.")] * 300
    return made


def table(spark, chats):
    rows = [(k, turn, *row) for k, chat in chats.items() for turn, row in enumerate(chat)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x")).repartition(5)


def test_repairs_are_the_cheapest(spark, chats):
    rows = table(spark, chats)
    audits = conversation_repair.audit_conversations(rows).cache()
    got = {r["conv_id"]: r for r in audits.collect()}
    repaired = {}
    for r in sorted(conversation_repair.repair_conversations(rows, audits).collect()):
        assert r["place"] == len(repaired.setdefault(r["conv_id"], []))
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert set(got) == set(chats)
    for k, chat in chats.items():
        faults = judged(chat)
        assert (got[k]["cost"], got[k]["audit"]) == cheapest(faults), chat
        assert [got[k][c] for c in ("truncated", "duplicate", "blank")] == [sum(f == n for *_, f in faults) for n in (1, 2, 3)]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired.get(k, [])))
        kept, old = [], iter(faults)
        for letter in got[k]["audit"]:
            text = "" if letter == "I" else next(old)[1]
            if letter != "D":
                kept.append(text)
        assert [text for _, text in repaired.get(k, [])] == kept


def test_missing_turns_and_repeated_turn_numbers(spark):
    rows = [(1, 3, "user", "A?"), (1, 7, "assistant", "B."), (1, None, "system", "Be kind."), (2, None, "user", None), (None, 1, "user", "x")]
    got = {r["conv_id"]: r for r in conversation_repair.audit_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2} and got[1]["gaps"] == 3 and got[1]["audit"] == "KKK" and got[2]["gaps"] == 0 and got[2]["audit"] == "D"


def test_passages_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(12)] + ["É1", "漢字", "the", "the", "the"]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([0, 1, 2, 3, 4, 5, 6, 9])] + [(7, "The-w1 w2"), (None, "w3 w4 w5 w5"), (9, None)]
    docs = [(k, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([3, 40, 400])))) for k in range(60)]
    docs += [(70, None), (71, ""), (72, "..."), (None, "w3 w4 w5 w5"), (73, "THE w1"), (73, "x W2")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def near(window, found, start, slack):
        return all(word in found[max(0, start + k - slack):max(0, start + k + slack + 1)] for k, word in enumerate(window))

    expected = []
    for i, text in docs:
        found, hit, exact, close = split(text), set(), set(), set()
        for item, passage in items:
            passage = split(passage)
            for k in range(max(1, len(passage) - 3) if passage else 0):
                window = passage[k:k + 4]
                for start in range(-4, len(found) + 4):
                    if start >= 0 and found[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        exact.add(str(item if item is not None else ""))
                    elif near(window, found, start, 1):
                        close.add(str(item if item is not None else ""))
        expected.append((str(i), len(found), len(hit), sorted(exact), sorted(close - exact)))
    rows = phrase_index.find_passages(spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit(1)),
                                      spark.createDataFrame(items, "item_id long, text string"), width=4).collect()
    assert sorted((str(r["doc_id"]), *r[1:]) for r in rows) == sorted(expected)


def test_benchmark_in_several_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "c d"), (3, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c"), (2, "c d"), (3, "d e")], "item_id long, text string")
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 1)
    got = sorted(phrase_index.find_passages(docs, items).select("doc_id", "n_hit", "items").collect())
    assert [tuple(r) for r in got] == [(1, 5, ["1", "2", "3"]), (2, 2, ["2"]), (3, 0, [])]


@pytest.mark.parametrize("dims", [3, 40])
def test_whitening_matches_a_direct_decomposition(spark, dims):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, dims)) @ rng.standard_normal((dims, dims)) + 100
    odd = [(900, None), (901, []), (902, [float("nan")] * dims), (903, [None] + [1.0] * (dims - 1)), (904, [1.0])]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    vectors = whitening.usable_vectors(table.withColumn("vector", F.lit(1)))
    model = whitening.fit(vectors, 8)
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    k = min(8, dims)
    assert model.n == 300 and model.trace == pytest.approx(values.sum())
    assert model.variances == pytest.approx(values[::-1][:k], rel=1e-12)
    assert np.abs((axes[:, ::-1][:, :k] * model.components).sum(axis=0)) == pytest.approx(np.ones(k), abs=1e-10)
    points = whitening.whitened(vectors, model)
    assert whitening.identity_error(points, model.n, k) < 1e-10
    found = np.array([r["vector"] for r in sorted(points.collect())])
    assert found == pytest.approx((data - data.mean(axis=0)) @ model.components / np.sqrt(model.variances))


def test_minres_solves_projected_equations():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((20, 20))
    a, q = a + a.T, np.linalg.qr(rng.standard_normal((20, 2)))[0]
    residual = whitening.project_out(rng.standard_normal((20, 2)), q)
    found = whitening.corrections(lambda block: a @ block, np.array([0.1, 0.7]), residual, q, 40)
    left = whitening.project_out(a @ found - found * [0.1, 0.7], q) + residual
    assert np.abs(left).max() < 1e-9


def test_empty_and_constant_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = conversation_repair.audit_conversations(none)
    assert audits.isEmpty() and conversation_repair.repair_conversations(none, audits).isEmpty()
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert phrase_index.find_passages(docs.limit(0), items).isEmpty()
    assert phrase_index.find_passages(docs, items.limit(0)).first()["n_hit"] == 0
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<double>")
    for table, rows in ((same, 4), (same.limit(0), 0)):
        vectors = whitening.usable_vectors(table)
        model = whitening.fit(vectors)
        assert len(model.variances) == 0 and vectors.count() == rows
        assert whitening.whitened(vectors, model).count() == rows
