"""Declared schemas of the raw inputs and the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a raw invoice line, in their delivered order.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
    + RAW_LINE_SCHEMA.fields
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

CLEAN_LINE_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields
    + [
        T.StructField("is_cancellation", T.BooleanType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

FACT_COLUMNS = [
    "sales_key",
    "invoice_no",
    "product_key",
    "customer_key",
    "date_key",
    "invoice_date",
    "customer_id",
    "country",
    "quantity",
    "unit_price",
    "revenue",
    "is_cancellation",
]

CLEAN_COLUMNS = LINE_COLUMNS + ["is_cancellation", "revenue"]
