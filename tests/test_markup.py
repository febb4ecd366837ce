"""Wiki markup to Markdown: normalisation and conversion cases, run through Spark."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.fixtures import CFG
from trackerflow.functions.markup import MarkupConverter
from trackerflow.operators.corpus import normalized, with_markdown
from trackerflow.session import prepare

# [input, expected] pairs; mentions resolve with alice -> alice-gh, bob -> bob-gh
CASES = [
    ["*bold* and _it_ and *open", "**bold** and *it* and *open"],
    ["-gone- +new+ x^2^ H~2~O", "~~gone~~ <ins>new</ins> x^2^ H~2~O"],
    ["*a _b_ c*", "**a *b* c**"],
    ["snake_case_name, a-b-c, 2 * 3 * 4", "snake_case_name, a-b-c, 2 * 3 * 4"],
    ["see (SI-1), not XSI-2", "see (#1), not XSI-2"],
    ["see https://t.example/browse/SI-12 now", "see #12 now"],
    ["use {{a *b*}}.", "use `a *b*`."],
    ["[the *docs*|https://t.example/d_e_f] [plain]", "[the **docs**](https://t.example/d_e_f) [plain]"],
    ["ask [~alice] or [~nobody]", "ask @alice-gh or [~nobody]"],
    ["!shots/a.png|width=3! {color:red}hot{color}", "![a.png](shots/a.png) hot"],
    ["h3. Title *x*\nh7. Title", "### Title **x**\nh7. Title"],
    ["# one\n## two\n* a\n** b\n- c", "1. one\n  1. two\n- a\n  - b\n- c"],
    ["||A||B||\n|1|*2*|", "| A | B |\n| --- | --- |\n| 1 | **2** |"],
    ["{code:java|title=A}\nint *x*;\n{code}\n*after*", "```java\nint *x*;\n```\n**after**"],
    ["{noformat}\n```\n{noformat}", "````\n```\n````"],
    ["{quote}\nhi *x*\n{quote}", "> hi **x**"],
    ["{panel:title=Note}\nhi\n{panel}", "> **Note**\n>\n> hi"],
    ["{code}\n*x*", "{code}\n**x**"],
    ["a\n\n{{\nx\n}}\n\nb", "a\n```scala\nx\n```\nb"],
    ["*a*\r\nb", "**a**\r\nb"],
    ["text\n", "text"],
    ["", ""],
]


@pytest.fixture(scope="module")
def converted(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    bodies = spark.createDataFrame(rows, "pos int, body string")
    user_map = spark.createDataFrame([("alice", "alice-gh"), ("bob", "bob-gh")], "name string, login string")
    out = with_markdown(bodies, user_map, ["pos"], CFG).collect()
    return {r["pos"]: r["markdown"] for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(converted, i):
    assert converted[i] == CASES[i][1]


def test_normalize_lone_braces(spark):
    df = spark.createDataFrame([("a\n\n{{\nx\n}}\n\nb",), ("x",), ("{{\n",), ("ends\n",)], "body string")
    got = [r[0] for r in df.select(normalized("body")).collect()]
    assert got == ["a\n{code}\nx\n{code}\nb\n", "x\n", "{code}", "ends\n"]


def test_conversion_never_raises_on_odd_text(spark):
    # made-up odd inputs: unbalanced marks, deep nesting, control characters
    odd = ["*" * 500, "_" * 301 + "x", "[" * 200, "{{" * 50, "\x00\x01 ", "~" * 999, "h1.", "-- -",
           "*a " * 2000, None]
    bodies = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "pos int, body string")
    user_map = spark.createDataFrame([], "name string, login string")
    out = with_markdown(bodies, user_map, ["pos"], CFG).collect()
    assert len(out) == len(odd)
    for r in out:
        if r["body"] is not None:
            assert isinstance(r["markdown"], str)


@pytest.mark.parametrize("mark", ["[a ", "*a ", "_", "{{", "[~", "!a", "|a", "||", "[x|", "https://", "{color:", "-a *b _c "])
def test_long_lines_take_linear_time(mark):
    convert = MarkupConverter("SI-", "https://t.example/browse/SI-", "scala").convert

    def seconds(size: int) -> float:
        start = time.thread_time()
        convert(mark * (size // len(mark)))
        return time.thread_time() - start

    seconds(10_000)
    assert seconds(200_000) < 60 * max(seconds(20_000), 0.002)  # a quadratic scan takes a hundred times as long


def test_texts_reach_python_in_small_batches(spark):
    prepare(spark)
    sizes = spark.range(0, 5000, 1, 1).mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long").collect()
    assert sum(r["n"] for r in sizes) == 5000 and max(r["n"] for r in sizes) <= 200
