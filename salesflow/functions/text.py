"""Text expressions: outer white-space removal, title case and report keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schemas import NULL_TOKENS, REPORT_COLLATION

# The characters removed from the ends of text: Unicode white space plus the
# information separators U+001C-U+001F, i.e. every character for which
# Python's str.isspace() holds (all lie below U+3001).
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column, tokens: list[str] | None = None) -> Column:
    """Null when the value is exactly one of the missing-value markers."""
    c = _col(c)
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner text.

    ``btrim`` with an explicit character set trims by code point without a
    regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the value or follows a non-letter.

    Every other letter is lower-cased. The value is cut in front of each letter
    that follows a non-letter; each piece keeps its first character upper-cased
    and the rest lower-cased. Upper-casing uses the full Unicode mapping, so a
    word-initial 'ß' becomes 'SS'.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})(?=\p{L})")
    fixed = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def report_key(c: str | Column) -> Column:
    """Grouping key that ignores letter case, accents and trailing spaces."""
    return F.collate(_col(c), REPORT_COLLATION)
