"""Reading delivered sales CSV files from storage.

Every field is read as text under the name that the header gives it, so no type
inference leaks into values and columns may come in any order. The position column ``row_pos`` carries
file order for de-duplication (a struct that sorts as file path, the split's start and a
within-split counter), taken straight after the scan. With ``multi_line``
(quoted fields holding line breaks) each file becomes one task; leave it off
for large files without such fields. Long rows are detected through the
corrupt-record column and fail the read, as a strict CSV reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.numbering import dense_number

CORRUPT = "_corrupt_record"


def read_feed_csv(spark: SparkSession, path: str, columns=None, multi_line: bool = False,
                  fail_on_long_rows: bool = True) -> DataFrame:
    """The feed's rows with every column as text plus ``row_pos`` and ``source_file``.

    ``columns`` defaults to the header of the first file; files with another header
    fail the read. A missing path raises. Short rows are padded with nulls.
    """
    columns = list(columns or spark.read.options(header=True, escape='"', multiLine=multi_line).csv(path).columns)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns]
                          + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (
        spark.read.schema(schema)
        .options(header=True, escape='"', multiLine=multi_line, mode="PERMISSIVE",
                 columnNameOfCorruptRecord=CORRUPT, columnPruning=False, enforceSchema=False,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    df = df.select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        ).alias("row_pos"),
        F.col("_metadata.file_name").alias("source_file"),
    )
    if fail_on_long_rows:
        # Commas inside quotes separate nothing.
        bare = F.regexp_replace(CORRUPT, '"[^"]*"', "")
        too_long = F.col(CORRUPT).isNotNull() & (F.size(F.split(bare, ",")) > len(columns))
        df = df.where(F.when(too_long, F.raise_error(F.lit("a CSV row has more fields than the header"))).isNull())
    return df.drop(CORRUPT)


def numbered_feed_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """:func:`read_feed_csv` with ``row_pos`` as a number: 0, 1, ... in the order of files and rows."""
    rows = read_feed_csv(spark, path, multi_line=multi_line).withColumnRenamed("row_pos", "_at")
    return dense_number(rows, "_at", "row_pos", 0).drop("_at")
