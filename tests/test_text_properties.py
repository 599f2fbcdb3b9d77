"""Text helpers against plain-Python definitions on random strings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barwatch.functions import text

# Unicode White_Space code points.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
MARKS = WHITE_SPACE + ".-–—"
ALPHABET = list("ab Z.9-") + ["–", "—", "é", "\U0001F600", "\r\n", "\x1c", "\x1d", "\x1e"] + list(WHITE_SPACE)


def _strings(seed, count=400):
    rnd = random.Random(seed)
    out = ["", "\n", "a\n", "\r\n\r\n", "x" * 401, "\U0001F600" * 401]
    for _ in range(count):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 30))))
    return out


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["o"] for r in df.select("i", expr(F.col("s")).alias("o")).orderBy("i").collect()]


def test_indent_lines_is_splitlines(spark):
    values = [v for v in _strings(1) if v]
    got = _run(spark, values, text.indent_lines)
    want = ["\n".join("    " + line for line in v.splitlines()) for v in values]
    assert got == want


def test_cut_counts_code_points(spark):
    values = _strings(2)
    for n in (1, 5, 400):
        got = _run(spark, values, lambda c, n=n: text.cut(c, n))
        want = [v if len(v) <= n else v[:n] + "…" for v in values]
        assert got == want


def test_strip_trailing_marks(spark):
    values = _strings(3)
    got = _run(spark, values, text.strip_trailing_marks)
    assert got == [v.rstrip(MARKS) for v in values]


def test_capitalize_first_keeps_the_rest(spark):
    values = _strings(4)
    got = _run(spark, values, text.capitalize_first)
    assert got == [v[:1].upper() + v[1:] for v in values]
