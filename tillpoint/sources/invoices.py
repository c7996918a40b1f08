"""Readers of the raw invoice tables, with declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.schemas import ARRIVAL_SCHEMA, CSV_LINE_SCHEMA, RAW_LINE_SCHEMA


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines stored as Parquet (eight line columns)."""
    return _conform(spark.read.parquet(path), RAW_LINE_SCHEMA)


def read_invoice_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Delivered messages: event_id, batch_no, arrived_at and the eight line columns."""
    return _conform(spark.read.parquet(path), ARRIVAL_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV export files stored one text line per row."""
    return _conform(spark.read.parquet(path), CSV_LINE_SCHEMA)


# Raise it when cleaning or the model changes, so that stored results are built anew.
RULES_VERSION = 5


def source_fingerprint(spark: SparkSession, *paths: str) -> str:
    """What tells whether source tables have changed, and the version of the rules, as a hash.

    Asks the file system once per table for its size, number of files and last change.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = [f"rules {RULES_VERSION}"]
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        whole = fs.getContentSummary(path)
        entries.append(f"{p},{whole.getLength()},{whole.getFileCount()},{fs.getFileStatus(path).getModificationTime()}")
    return hashlib.sha256("|".join(entries).encode()).hexdigest()
