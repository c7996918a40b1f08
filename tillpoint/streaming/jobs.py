"""Streaming pipelines over delivered invoice lines.

``clean_stream`` is the spine: arrivals are de-duplicated with streaming
state on the SHA-256 identity of their eight raw columns (no watermark, since
no line is ever too late), cleaned, and appended to a Parquet folder by the
file sink, which with its checkpoint writes every line exactly once across
restarts. Downstream jobs read that folder as a stream and keep small
tables current with ``foreachBatch``, recomputing only the keys a
micro-batch touched. The folder is partitioned by ``sale_month``, so a
recomputation of some months reads only their folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tillpoint.functions import money, month_start
from tillpoint.operators.cleaning import clean_after_dedup, drop_exact_duplicates
from tillpoint.plans.incremental import IncrementalWarehouse, line_identity
from tillpoint.schemas import CLEAN_COLUMNS, CLEAN_LINE_SCHEMA, LINE_COLUMNS
from tillpoint.sources.warehouse import read_if_stored
from tillpoint.streaming.common import latest_rows, read_arrivals_stream, state_on_disk, store_changes

CUSTOMER_BUCKETS = 64

_CLEAN_STORE_SCHEMA = T.StructType(
    CLEAN_LINE_SCHEMA.fields
    + [T.StructField("line_id", T.BinaryType()), T.StructField("sale_month", T.DateType())]
)
_ACTIVITY = "customer_id bigint, orders bigint, revenue double, first_purchase timestamp_ntz, last_purchase timestamp_ntz"
_INVOICES = (
    "customer_id bigint, invoice_no string, revenue decimal(34,6), first_purchase timestamp_ntz,"
    " last_purchase timestamp_ntz, micro_batch bigint, bucket int"
)


def _run(stream: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream until it has caught up."""
    with state_on_disk(SparkSession.active()):
        stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def clean_stream(spark: SparkSession, arrivals_path: str, root: str) -> str:
    """Run the cleaning stream until caught up; returns the output folder."""
    out = f"{root}/clean_lines"
    arrivals = read_arrivals_stream(spark, arrivals_path).select(*LINE_COLUMNS)
    clean = clean_after_dedup(line_identity(arrivals).dropDuplicates(["line_id"]), "line_id")
    by_month = clean.withColumn("sale_month", month_start("invoice_date"))
    stream = by_month.writeStream.format("parquet").partitionBy("sale_month").option("path", out)
    _run(stream.outputMode("append"), f"{root}/_checkpoints/clean_lines")
    return out


def read_clean_store(spark: SparkSession, folder: str, months: list | None = None) -> DataFrame:
    """Stored clean lines with their identity; only ``months`` (partition pruning) if given."""
    store = spark.read.schema(_CLEAN_STORE_SCHEMA).parquet(folder)
    if months is not None:
        store = store.where(F.col("sale_month").isin(months))
    return store.select(*CLEAN_COLUMNS, "line_id")


def _clean_lines_as_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(_CLEAN_STORE_SCHEMA).parquet(folder)


def streaming_clean_lines(spark: SparkSession, arrivals_path: str, root: str) -> DataFrame:
    """Cleaned arrival lines, each delivered line once."""
    folder = clean_stream(spark, arrivals_path, root)
    return read_clean_store(spark, folder).select(*CLEAN_COLUMNS)


def _monthly(lines: DataFrame) -> DataFrame:
    return (
        lines.where(~F.col("is_cancellation"))
        .groupBy(month_start("invoice_date").alias("month_start"))
        .agg(
            F.sum(money("revenue")).cast("double").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def streaming_monthly_revenue(spark: SparkSession, arrivals_path: str, root: str) -> DataFrame:
    """Monthly sales revenue, orders and active customers, updated per micro-batch."""
    folder, table = clean_stream(spark, arrivals_path, root), f"{root}/monthly_revenue"

    def handler(batch: DataFrame, batch_id: int) -> None:
        touched = batch.where(~F.col("is_cancellation") & F.col("sale_month").isNotNull())
        # Calendar months a micro-batch touched: a bounded list, taken to the
        # driver so the re-read prunes to those partition folders.
        months = [r[0] for r in touched.select("sale_month").distinct().collect()]
        store_changes(_monthly(read_clean_store(spark, folder, months)), table, batch_id)

    _run(_clean_lines_as_stream(spark, folder).writeStream.foreachBatch(handler), f"{root}/_checkpoints/monthly_revenue")
    return latest_rows(spark, table, ["month_start"], "month_start date, revenue double, orders bigint, active_customers bigint")


def streaming_hourly_country_revenue(spark: SparkSession, arrivals_path: str, root: str) -> DataFrame:
    """Event-time hourly sales lines and revenue per country, no lateness limit.

    A stateful streaming aggregation over one-hour tumbling windows; without a
    watermark every window stays open, so a late line still counts in its hour.
    Changed groups are written per micro-batch (update mode).
    """
    folder, table = clean_stream(spark, arrivals_path, root), f"{root}/hourly_country"
    hourly = (
        _clean_lines_as_stream(spark, folder)
        .where(~F.col("is_cancellation"))
        .groupBy("country", F.window("invoice_date", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(money("revenue")).cast("double").alias("revenue"))
        .select("country", F.col("w.start").alias("window_start"), "lines", "revenue")
    )
    stream = hourly.writeStream.outputMode("update").foreachBatch(lambda rows, number: store_changes(rows, table, number))
    _run(stream, f"{root}/_checkpoints/hourly_country")
    schema = "country string, window_start timestamp_ntz, lines bigint, revenue double"
    return latest_rows(spark, table, ["country", "window_start"], schema)


def _by_invoice(lines: DataFrame) -> DataFrame:
    """What lines add to each customer's invoices; sums and extremes can be combined later."""
    return (
        lines.where(~F.col("is_cancellation"))
        .groupBy("bucket", "customer_id", "invoice_no")
        .agg(
            F.sum(money("revenue")).alias("revenue"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )


def _known_by_bucket(lines: DataFrame) -> DataFrame:
    """Lines with a customer, and the customer's bucket."""
    return lines.where(F.col("customer_id").isNotNull()).withColumn("bucket", F.pmod(F.hash("customer_id"), F.lit(CUSTOMER_BUCKETS)))


def _activity(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )


def streaming_customer_activity(spark: SparkSession, raw: DataFrame, arrivals_path: str, root: str) -> DataFrame:
    """Per customer: orders, revenue, first and last purchase, kept current per micro-batch.

    State starts from the cleaned loaded lines; arrivals already among them
    (by raw line identity) are not counted twice. What each micro-batch adds to
    an invoice is stored by customer bucket, so keeping a customer current
    reads a few rows per invoice of some buckets, and no lines.
    """
    loaded, invoices, table = f"{root}/loaded_lines", f"{root}/invoices", f"{root}/customer_activity"

    def store_invoices(lines: DataFrame, number: int) -> None:
        rows = _by_invoice(lines).withColumn("micro_batch", F.lit(number))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("micro_batch", "bucket").parquet(invoices)

    def read_invoices() -> DataFrame:
        return read_if_stored(spark, invoices, _INVOICES)

    if latest_rows(spark, table, ["customer_id"], _ACTIVITY).isEmpty():
        first = _known_by_bucket(clean_after_dedup(line_identity(drop_exact_duplicates(raw)), "line_id"))
        first.write.mode("overwrite").partitionBy("bucket").parquet(loaded)
        store_invoices(spark.read.parquet(loaded), -1)
        store_changes(_activity(read_invoices()), table, -1)
    folder = clean_stream(spark, arrivals_path, root)

    def handler(batch: DataFrame, batch_id: int) -> None:
        lines = _known_by_bucket(batch)
        # At most CUSTOMER_BUCKETS numbers; a line's identity includes its customer, so equal lines share a bucket.
        buckets = [r.bucket for r in lines.select("bucket").distinct().collect()]
        seen = read_if_stored(spark, loaded, "line_id binary, bucket int").where(F.col("bucket").isin(buckets))
        store_invoices(lines.join(seen.select("line_id"), "line_id", "left_anti"), batch_id)
        known = read_invoices().where(F.col("bucket").isin(buckets) & (F.col("micro_batch") <= batch_id))
        touched = known.join(lines.select("customer_id").distinct(), "customer_id", "left_semi")
        store_changes(_activity(touched), table, batch_id)

    _run(_clean_lines_as_stream(spark, folder).writeStream.foreachBatch(handler), f"{root}/_checkpoints/customer_activity")
    return latest_rows(spark, table, ["customer_id"], _ACTIVITY)


def streaming_fact_sales(spark: SparkSession, raw: DataFrame, arrivals_path: str, root: str) -> DataFrame:
    """Fact rows for delivered lines new to the warehouse.

    Each micro-batch is one batch of an incremental warehouse, which ignores
    those it already has. When the stream has caught up, unseen products and
    customers get their keys, and then the fact table its rows.
    """
    warehouse = IncrementalWarehouse(spark, f"{root}/warehouse")
    warehouse.initialize(raw)

    def handler(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        warehouse.add_lines(batch.withColumn("batch_no", F.lit(number).cast("bigint")), number)

    _run(read_arrivals_stream(spark, arrivals_path).writeStream.foreachBatch(handler), f"{root}/_checkpoints/fact_sales")
    warehouse.give_keys()
    return warehouse.new_fact()


# SQL statements of the final stream results, for checking against an independent engine.
def _reference_sql():
    from tillpoint.operators.cleaning import CLEANED_LINES_CTES

    cols = ", ".join(LINE_COLUMNS)
    prefix = "WITH " + CLEANED_LINES_CTES.replace("{source}", f"(SELECT {cols} FROM invoice_arrivals) AS src")
    return {
        "streaming_clean_lines": prefix + "\nSELECT * FROM cleaned",
        "streaming_monthly_revenue": prefix
        + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
       CAST(sum(CAST(revenue AS DECIMAL(24,6))) AS DOUBLE) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS active_customers
FROM cleaned WHERE NOT is_cancellation GROUP BY 1""",
        "streaming_hourly_country_revenue": prefix
        + """
SELECT country, date_trunc('hour', invoice_date) AS window_start, count(*) AS lines,
       CAST(sum(CAST(revenue AS DECIMAL(24,6))) AS DOUBLE) AS revenue
FROM cleaned WHERE NOT is_cancellation GROUP BY 1, 2""",
    }


REFERENCE_SQL = _reference_sql()
