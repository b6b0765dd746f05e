"""Column names, constants and table schemas of the sales data model.

The Spanish column names and reason codes are part of the stored tables'
contract with their readers, so they are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered sales feed, in the order of the sales table insert,
# plus the free-text extra column that some feeds carry.
FEED_COLUMNS = [
    "fecha",
    "producto",
    "categoria",
    "cantidad",
    "precio_unitario",
    "total",
    "cliente_id",
    "region",
    "vendedor",
    "notas",
]

# Text columns that the cleaning job trims.
TEXT_COLUMNS = ["producto", "categoria", "region", "vendedor", "cliente_id"]

# Missing-value markers that a CSV reader with default settings treats as null
# (the 19 default NA strings of the common pandas reader), matched exactly.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Fill-in values for a missing salesperson and a missing customer.
DEFAULT_VENDEDOR = "Sin asignar"
DEFAULT_CLIENTE = "CLI-00000"

# Rejection codes, in the order in which they are listed in a reason text.
REASON_FECHA = "fecha_nula"
REASON_CANTIDAD = "cantidad_invalida"
REASON_PRECIO = "precio_invalido"
REASON_PRODUCTO = "producto_vacio"
REASON_ORDER = [REASON_FECHA, REASON_CANTIDAD, REASON_PRECIO, REASON_PRODUCTO]

# Columns that identify one sale when removing repeated rows.
DEDUPE_KEY = ["fecha", "producto", "cantidad", "precio_unitario", "cliente_id"]

# Maximum text lengths (in characters) of the stored sales table.
TEXT_LIMITS = {
    "producto": 100,
    "categoria": 50,
    "cliente_id": 20,
    "region": 50,
    "vendedor": 100,
}

# The nine columns written to the sales table, in insert order.
LOAD_COLUMNS = [
    "fecha",
    "producto",
    "categoria",
    "cantidad",
    "precio_unitario",
    "total",
    "cliente_id",
    "region",
    "vendedor",
]

# Collation under which reports group text keys: letter case, accents and
# trailing spaces are ignored.
REPORT_COLLATION = "UNICODE_CI_AI_RTRIM"

RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_pos", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

VENTAS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("fecha", T.DateType(), False),
        T.StructField("producto", T.StringType(), False),
        T.StructField("categoria", T.StringType(), False),
        T.StructField("cantidad", T.IntegerType(), False),
        T.StructField("precio_unitario", T.DecimalType(10, 2), False),
        T.StructField("total", T.DecimalType(12, 2), False),
        T.StructField("cliente_id", T.StringType(), True),
        T.StructField("region", T.StringType(), False),
        T.StructField("vendedor", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("execution_id", T.StringType(), False),
        T.StructField("raw_data", T.StringType(), False),
        T.StructField("rejection_reason", T.StringType(), False),
        T.StructField("rejected_at", T.TimestampType(), True),
    ]
)

ETL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("execution_id", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("records_processed", T.LongType(), True),
        T.StructField("records_rejected", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("completed_at", T.TimestampType(), True),
        T.StructField("duration_seconds", T.DecimalType(10, 3), True),
    ]
)
