"""Scalar behaviour of the cleaning expressions on small hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow.functions import epoch_millis, round_cents_half_even, strip_ws, title_case
from salesflow.operators import cleaning
from salesflow.schemas import NULL_TOKENS


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def col_values(df, col="v"):
    return [r[col] for r in df.orderBy("i").collect()]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    wrapped = ["  a ", "\ta\n", " a ", "\u001fa\u001c", "\u0085a", "a b ", "   ", "", None]
    out = col_values(one_col(spark, wrapped).select("i", strip_ws(F.col("v")).alias("v")))
    assert out == ["a", "a", "a", "a", "a", "a b", "", "", None]


def test_title_case_examples(spark):
    cases = {
        "LOMAS-SUR": "Lomas-Sur",
        "punta d'arco": "Punta D'Arco",
        "RÍO ÁNGELES": "Río Ángeles",
        "2do piso": "2Do Piso",
        "o'higgins": "O'Higgins",
        "": "",
    }
    df = one_col(spark, list(cases) + [None]).select("i", title_case(F.col("v")).alias("v"))
    assert col_values(df) == list(cases.values()) + [None]


def test_title_case_ignores_input_case(spark):
    vals = ["costa norte", "COSTA NORTE", "CoStA nOrTe"]
    out = set(col_values(one_col(spark, vals).select("i", title_case(F.col("v")).alias("v"))))
    assert out == {"Costa Norte"}


def test_null_tokens_exact_and_idempotent(spark):
    vals = NULL_TOKENS + [" NA", "na", "value", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "row_pos int, fecha string")
    once = cleaning.csv_null_tokens(df, cols=["fecha"])
    twice = cleaning.csv_null_tokens(once, cols=["fecha"])
    got = [r["fecha"] for r in once.orderBy("row_pos").collect()]
    assert got == [None] * len(NULL_TOKENS) + [" NA", "na", "value", None]
    assert once.orderBy("row_pos").collect() == twice.orderBy("row_pos").collect()


@pytest.mark.parametrize(
    "text,expected",
    [
        ("+4", 4.0),
        ("1e2", 100.0),
        (" 2.5 ", 2.5),
        (".5", 0.5),
        ("5.", 5.0),
        ("-3", -3.0),
        ("1,5", None),
        ("abc", None),
        ("0x10", None),
        ("1d", None),
        ("NaN", None),
        ("inf", None),
        ("1e999", None),
        ("S/ 120.00", None),
        ("1.234,50", None),
        ("", None),
    ],
)
def test_numbers(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "row_pos int, cantidad string")
    assert cleaning.coerce_numeric(df, cols=["cantidad"]).first()["cantidad"] == expected


def test_cents_rounding_ties_to_even_on_binary_values(spark):
    df = one_col(spark, [0.125, 1.005, 1.015, 2.675], "double")
    out = col_values(df.select("i", round_cents_half_even(F.col("v")).alias("v")))
    assert out == [0.12, 1.0, 1.01, 2.68]


D = dt.datetime


@pytest.mark.parametrize(
    "text,day_first,month_first",
    [
        ("2024-03-04", D(2024, 3, 4), D(2024, 3, 4)),
        ("2024-3-4", D(2024, 3, 4), D(2024, 3, 4)),
        ("2024-02-04 09:00:00", D(2024, 2, 4, 9), D(2024, 2, 4, 9)),
        ("2024-02-04T17:30", D(2024, 2, 4, 17, 30), D(2024, 2, 4, 17, 30)),
        ("2023-01-12T08:44:59-05:00", D(2023, 1, 12, 8, 44, 59), D(2023, 1, 12, 8, 44, 59)),
        ("2023-01-12 08:44:59.1234567Z", D(2023, 1, 12, 8, 44, 59, 123456), D(2023, 1, 12, 8, 44, 59, 123456)),
        ("2024/03/04", D(2024, 3, 4), D(2024, 3, 4)),
        ("20240304", D(2024, 3, 4), D(2024, 3, 4)),
        ("03/04/2024", D(2024, 4, 3), D(2024, 3, 4)),
        ("13/04/2024", D(2024, 4, 13), D(2024, 4, 13)),
        ("04-13-2024", D(2024, 4, 13), D(2024, 4, 13)),
        (" 2024-03-04\t", D(2024, 3, 4), D(2024, 3, 4)),
        ("31/02/2024", None, None),
        ("2024-13-01", None, None),
        ("2024-02-30", None, None),
        ("00/00/0000", None, None),
        ("1500-01-01", None, None),
        ("2024-01-01 24:00", None, None),
        ("sin fecha", None, None),
        ("ayer", None, None),
        ("03/04/24", None, None),
        ("", None, None),
    ],
)
def test_dates(spark, text, day_first, month_first):
    df = spark.createDataFrame([(1, text)], "row_pos int, fecha string")
    assert cleaning.parse_dates(df).first()["fecha"] == day_first
    assert cleaning.parse_dates(df, day_first=False).first()["fecha"] == month_first


def test_date_text_is_matched_once(spark, capsys):
    cleaning.parse_dates(one_col(spark, ["2024-01-02"]), "v").explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1


def test_epoch_millis_reads_wall_time_as_utc(spark):
    df = spark.createDataFrame([(D(2024, 1, 2, 3, 4, 5, 678000),)], "t timestamp_ntz")
    assert df.select(epoch_millis("t").alias("m")).first()["m"] == 1704164645678
