"""Row-level cleaning steps of the sales feed.

Each step is a narrow ``DataFrame -> DataFrame`` function over named columns,
so chains of them fuse into one whole-stage-codegen stage next to the scan.
They are usable alone (``df.transform(trim_strings)``) or through
:func:`prepare_feed`, which applies them in the job's order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import (
    date_parts,
    decimal_text_value,
    finite,
    null_tokens_to_null,
    round_cents_half_even,
    strip_ws,
    timestamp_from_parts,
    title_case,
    within_year_range,
)
from salesflow.schemas import DEFAULT_CLIENTE, DEFAULT_VENDEDOR, FEED_COLUMNS, TEXT_COLUMNS


@dataclass(frozen=True)
class CleaningOptions:
    """The options in which the two presets of the cleaning job differ.

    ``null_text``: text that a missing value in a text column becomes before
    trimming, or ``None`` to keep it missing. ``day_first``: whether ``d/M/yyyy``
    dates are read day first (month first only as a fallback) or the reverse.
    """

    null_text: str | None = None
    day_first: bool = True


# The cleaning the job was meant to do: missing text stays missing, so the
# fill-in values apply, and ambiguous dates are read day first.
INTENDED = CleaningOptions(null_text=None, day_first=True)
# Compatibility with earlier loads of the sales table: missing text becomes
# the word 'nan' and ambiguous dates are read month first.
FAITHFUL = CleaningOptions(null_text="nan", day_first=False)


def _present(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c in df.columns]


def csv_null_tokens(df: DataFrame, cols=FEED_COLUMNS, tokens: list[str] | None = None) -> DataFrame:
    """Turn exact missing-value markers into nulls in the given columns."""
    return df.withColumns({c: null_tokens_to_null(c, tokens) for c in _present(df, cols)})


def _trimmed(c: str, null_text: str | None) -> Column:
    v = F.col(c).cast("string")
    if null_text is not None:
        v = F.coalesce(v, F.lit(null_text))
    return strip_ws(v)


def trim_strings(df: DataFrame, cols=TEXT_COLUMNS, null_text: str | None = None) -> DataFrame:
    """Strip outer white space from text columns; inner text is kept.

    A value of only white space becomes the empty string; null stays null
    unless ``null_text`` replaces it first.
    """
    return df.withColumns({c: _trimmed(c, null_text) for c in _present(df, cols)})


def title_case_region(df: DataFrame, col: str = "region") -> DataFrame:
    """Standard capitalisation of region names (see :func:`title_case`)."""
    return df.withColumn(col, title_case(col)) if col in df.columns else df


def parse_dates(df: DataFrame, col: str = "fecha", day_first: bool = True) -> DataFrame:
    """Parse the sale date text into ``timestamp_ntz``; unreadable text is null.

    Accepted: ``yyyy-M-d`` with an optional time (``H:mm`` or ``H:mm:ss`` with an
    optional fraction) and an optional ``Z`` or UTC offset that is dropped,
    ``yyyy/M/d``, ``yyyyMMdd``, and ``d/M/yyyy`` or ``d-M-yyyy`` read day first
    (month first only when that is no real date; ``day_first=False`` swaps the
    preference). Years outside 1677-2262 give null. Each stage is its own
    column, so the parts and the moment are each computed once per row.
    """
    return (
        df.withColumn("_date_parts", date_parts(strip_ws(F.col(col))))
        .withColumn("_date_ts", timestamp_from_parts(F.col("_date_parts"), day_first))
        .withColumn(col, within_year_range(F.col("_date_ts")))
        .drop("_date_parts", "_date_ts")
    )


def coerce_numeric(df: DataFrame, cols=("cantidad", "precio_unitario")) -> DataFrame:
    """Convert plain decimal text to double; anything else becomes null.

    After removing outer white space, only an optional sign, digits with an
    optional point and fraction (or a point and digits) and an optional
    exponent are numbers; a value too large for a double is null.
    """
    cols = _present(df, cols)
    # The trimmed text is a column of its own, so it is computed once per row.
    staged = df.withColumns({f"_num_{c}": strip_ws(F.col(c)) for c in cols})
    staged = staged.withColumns({f"_num_{c}": decimal_text_value(F.col(f"_num_{c}")) for c in cols})
    return staged.withColumns({c: finite(F.col(f"_num_{c}")) for c in cols}).drop(*[f"_num_{c}" for c in cols])


def abs_quantity(df: DataFrame, col: str = "cantidad", flag: str | None = None) -> DataFrame:
    """Make negative quantities positive; optionally flag which ones were."""
    out = {col: F.abs(F.col(col))}
    if flag:
        out = {flag: F.coalesce(F.col(col) < 0, F.lit(False)), **out}
    return df.withColumns(out)


def recompute_total(df: DataFrame, qty: str = "cantidad", price: str = "precio_unitario",
                    out: str = "total") -> DataFrame:
    """Overwrite the line total with quantity x price rounded to cents, ties to even."""
    return df.withColumn(out, round_cents_half_even(F.col(qty) * F.col(price)))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill a missing salesperson and a missing customer with placeholders."""
    defaults = defaults or {"vendedor": DEFAULT_VENDEDOR, "cliente_id": DEFAULT_CLIENTE}
    return df.fillna({k: v for k, v in defaults.items() if k in df.columns})


def truncate_to_date(df: DataFrame, col: str = "fecha") -> DataFrame:
    """Drop the time of day from a parsed sale date."""
    return df.withColumn(col, F.col(col).cast("date"))


def prepare_feed(raw: DataFrame, options: CleaningOptions = INTENDED, with_flags: bool = False,
                 fill: bool = True) -> DataFrame:
    """Apply the row-level steps in the job's order.

    Null markers, trimming, region title case, dates, numbers, absolute
    quantity, recomputed total and fill-in values. With ``with_flags`` the
    frame also carries what the cleaning counters need: ``_strings_changed``
    (cells changed by trimming or title case), ``_date_unreadable`` (a date
    text that did not parse), ``_was_negative`` and ``_nulls`` (null cells
    after conversion and before fill-in). ``fill=False`` stops before the
    fill-in values.
    """
    df = csv_null_tokens(raw)
    text_cols = _present(df, TEXT_COLUMNS)
    if with_flags:
        df = df.withColumns({f"_orig_{c}": F.col(c) for c in text_cols})
        df = df.withColumn("_orig_fecha", F.col("fecha"))
    df = trim_strings(df, text_cols, options.null_text)
    df = title_case_region(df)
    df = parse_dates(df, day_first=options.day_first)
    df = coerce_numeric(df)
    df = abs_quantity(df, flag="_was_negative" if with_flags else None)
    df = recompute_total(df)
    if with_flags:
        changed = [
            (F.col(f"_orig_{c}").isNull() & F.col(c).isNotNull())
            | (F.col(f"_orig_{c}").isNotNull() & (F.col(f"_orig_{c}") != F.col(c)))
            for c in text_cols
        ]
        null_cols = _present(df, FEED_COLUMNS)
        df = df.withColumns(
            {
                "_strings_changed": sum((x.cast("int") for x in changed), F.lit(0)),
                "_date_unreadable": F.col("_orig_fecha").isNotNull() & F.col("fecha").isNull(),
                "_nulls": sum((F.col(c).isNull().cast("int") for c in null_cols), F.lit(0)),
            }
        ).drop(*[f"_orig_{c}" for c in text_cols], "_orig_fecha")
    return fill_defaults(df) if fill else df
