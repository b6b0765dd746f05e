"""Parsing delivered CSV files that arrive as raw lines.

A file is the lines of one ``file_name`` in ``line_no`` order (a line delivered
twice is taken once). Line 1 is the header. Fields are comma-separated; a
field opened by a double quote runs to its closing quote (``""`` is one quote)
and may span lines. Blank lines outside quotes are skipped.

A quote opens a field only where the field starts; elsewhere it is text. So a line
either keeps whether its file is inside a quoted field, flips it, or sets it, which
two patterns tell without the lines before. The state at a line is then the last
value set, turned by the flips since: running values over each file. They are
computed in two levels so that no task ever holds a whole file: lines are cut into
chunks of ``chunk_lines`` consecutive lines; per-chunk totals are carried over the
file (one row per chunk), and each line adds what comes before it in its own chunk.
The same scheme carries the start line of the record a line belongs to and the
record number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.schemas import FEED_COLUMNS

# Text after an opening quote up to its closing quote ("" inside stands for one quote).
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# A field after its comma. Text between a closing quote and the next comma belongs to
# the field; a field that is never closed runs to the end of the record.
FIELD_PATTERN = rf',("{_QUOTED}(?:"[^,]*+|$)|[^,]*+)'
# Closed fields with their commas, then one that is still open at the end of the line.
_OPENS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED}$'
BOM = "\ufeff"  # byte-order mark that some delivered files start with
DEFAULT_CHUNK_LINES = 4096


def _prefix(lines: DataFrame, specs: list[tuple[str, str, str]], file_col: str, chunk_lines: int) -> DataFrame:
    """Inclusive prefix aggregates over each file's lines in ``line_no`` order.

    ``specs`` lists (value column, output column, ``sum``, ``max`` or ``before``,
    the maximum over earlier lines only). Two
    levels: within a chunk of lines (a window partitioned by file and chunk),
    and across the chunk totals of the file (a window over one row per
    chunk). Both windows and the join share the (file, chunk) partitioning.
    """
    aggs = {"sum": F.sum, "max": F.max, "before": F.max}
    with_chunk = lines.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines))
    totals = with_chunk.groupBy(file_col, "_chunk").agg(
        *[aggs[how](value).alias(f"_t_{out}") for value, out, how in specs]
    )
    w_chunks = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        file_col, "_chunk", *[aggs[how](f"_t_{out}").over(w_chunks).alias(f"_c_{out}") for _, out, how in specs]
    )
    w_lines = Window.partitionBy(file_col, "_chunk").orderBy("line_no")
    inner = with_chunk.withColumns({
        f"_i_{out}": aggs[how](value).over(w_lines.rowsBetween(Window.unboundedPreceding, -1 if how == "before" else 0))
        for value, out, how in specs
    })
    joined = inner.join(carried, [file_col, "_chunk"], "left")
    combined = {}
    for _, out, how in specs:
        carry, inside = F.col(f"_c_{out}"), F.col(f"_i_{out}")
        combined[out] = (F.coalesce(carry, F.lit(0)) + inside) if how == "sum" else F.greatest(carry, inside)
    temp = [f"_{p}_{out}" for _, out, _ in specs for p in ("c", "i")]
    return joined.withColumns(combined).drop("_chunk", *temp)


def records(lines: DataFrame, file_col: str = "file_name", chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per CSV record: file, record index (0 is the header) and its text."""
    distinct_lines = lines.groupBy(file_col, "line_no").agg(F.min("line").alias("line"))
    line = F.col("line")
    # Whether the line ends inside a quoted field if it starts outside, and if it starts inside.
    from_outside = line.rlike(rf"^{_OPENS}")
    from_inside = line.rlike(rf'^{_QUOTED}(?:"[^,]*+,{_OPENS}|$)')
    q = distinct_lines.withColumns({"_a": from_outside.cast("int"), "_b": from_inside.cast("int")})
    q = q.withColumn("_flip", (F.col("_a") > F.col("_b")).cast("long"))
    q = _prefix(q, [("_flip", "_flips", "sum")], file_col, chunk_lines)
    # The line that sets the state, the value, and whether the flips so far are odd.
    q = q.withColumn("_set", F.when(F.col("_a") == F.col("_b"), F.col("line_no") * F.lit(4).cast("long") + 2 * F.col("_a") + F.col("_flips") % 2))
    q = _prefix(q, [("_set", "_last_set", "before")], file_col, chunk_lines)
    last = F.coalesce("_last_set", F.lit(0))
    inside = (F.floor(last / 2) + last + F.col("_flips") - F.col("_flip")) % 2 == 1  # the line continues a quoted field
    marked = q.withColumn("_start", (~inside & (F.col("line") != "")).cast("int")).withColumn(
        "_keep", inside | (F.col("line") != "")
    ).where("_keep")
    marked = marked.withColumn("_start_line", F.when(F.col("_start") == 1, F.col("line_no")))
    marked = _prefix(marked, [("_start_line", "_rec_line", "max"), ("_start", "_rec_no", "sum")], file_col,
                     chunk_lines)
    grouped = marked.groupBy(file_col, "_rec_line").agg(
        F.min("_rec_no").alias("_rec_no"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
    )
    return grouped.select(
        file_col,
        (F.col("_rec_no") - 1).cast("int").alias("registro"),
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
    )


def split_fields(text: Column) -> Column:
    """The record's fields, unquoted, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, rf'^"({_QUOTED})', 1)
        after = F.regexp_extract(f, rf'(?s)^"{_QUOTED}"(.*)$', 1)
        return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(f)

    return F.transform(raw, unquote)


def parse_lines(lines: DataFrame, file_col: str = "file_name", columns=FEED_COLUMNS,
                chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every data record with its fields, its file's header and both counts.

    Columns: file, ``registro`` (from 1), ``fields``, ``header``, ``campos`` and
    ``esperados``. The header side (one row per file) is joined on the file
    name; adaptive execution broadcasts it when its measured size is small.
    """
    recs = records(lines, file_col, chunk_lines).withColumn("fields", split_fields(F.col("text")))
    first = lines.where("line_no = 1").groupBy(file_col).agg(F.min("line").alias("line"))
    headers = first.select(
        file_col,
        F.transform(split_fields(F.regexp_replace(F.col("line"), "^" + BOM, "")), lambda h: F.trim(h)).alias("header"),
    )
    data = recs.where(F.col("registro") > 0).join(headers, file_col)
    return data.select(
        file_col,
        "registro",
        "fields",
        "header",
        F.size("fields").alias("campos"),
        F.size("header").alias("esperados"),
    )


def bind_columns(parsed: DataFrame, file_col: str = "file_name", columns=FEED_COLUMNS) -> DataFrame:
    """Records bound to column names by header position; empty or absent fields are null."""
    out = [file_col, "registro"]
    for c in columns:
        idx = F.array_position(F.col("header"), c).cast("int")
        value = F.when((idx > 0) & (idx <= F.col("campos")), F.element_at(F.col("fields"), idx))
        out.append(F.when(value != "", value).alias(c))
    return parsed.select(*out)


def csv_scan(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Feed records bound to the header's column names; records longer than the header are set aside."""
    parsed = parse_lines(lines, file_col)
    return bind_columns(parsed.where(F.col("campos") <= F.col("esperados")), file_col)


def ragged_rows(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Records whose field count differs from their file's header."""
    parsed = parse_lines(lines, file_col)
    return parsed.where(F.col("campos") != F.col("esperados")).select(
        file_col, "registro", F.col("campos").cast("int"), F.col("esperados").cast("int")
    )
