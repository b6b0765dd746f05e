"""Column expressions shared by the operators; all are built-in Spark functions."""

from salesflow.functions.dates import (
    canonical_date_text,
    date_parts,
    epoch_millis,
    timestamp_from_parts,
    within_year_range,
)
from salesflow.functions.numbers import decimal_text_value, finite, round_cents_half_even
from salesflow.functions.text import null_tokens_to_null, report_key, strip_ws, title_case

__all__ = [
    "canonical_date_text",
    "date_parts",
    "decimal_text_value",
    "epoch_millis",
    "finite",
    "null_tokens_to_null",
    "report_key",
    "round_cents_half_even",
    "strip_ws",
    "timestamp_from_parts",
    "title_case",
    "within_year_range",
]
