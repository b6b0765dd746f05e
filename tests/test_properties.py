"""Properties of the text and number rules on generated strings, against plain Python.

One known exception is left out of the idempotence property: a word-initial
'ß' upper-cases to 'SS' (full Unicode case mapping), which title-cases to 'Ss'
on a second pass.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.functions import strip_ws, title_case
from salesflow.operators import cleaning

ALPHABET = st.sampled_from(list("aAbZñÑéÉüßx 0123456789'-.,+eE\t\n  \u001f\u0085/:"))
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def python_number(s: str):
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return None if v in (float("inf"), float("-inf")) else v


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", expr.alias("o")).orderBy("i").collect()]


@SETTINGS
@given(TEXTS)
def test_strip_matches_python_strip(spark, values):
    assert evaluate(spark, values, strip_ws(F.col("v"))) == [v.strip() for v in values]


@SETTINGS
@given(TEXTS)
def test_title_case_matches_the_letter_rule(spark, values):
    assert evaluate(spark, values, title_case(F.col("v"))) == [python_title(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_numbers_match_the_decimal_text_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_pos int, cantidad string")
    got = [r["cantidad"] for r in cleaning.coerce_numeric(df, cols=["cantidad"]).orderBy("row_pos").collect()]
    assert got == [python_number(v) for v in values]


@SETTINGS
@given(st.lists(st.text(ALPHABET.filter(lambda ch: ch != "ß"), max_size=12), min_size=1, max_size=60))
def test_trim_and_title_are_idempotent(spark, values):
    once = evaluate(spark, values, title_case(strip_ws(F.col("v"))))
    assert evaluate(spark, once, title_case(strip_ws(F.col("v")))) == once
