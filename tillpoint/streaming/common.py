"""Shared pieces: stream sources, and tables kept current by micro-batches.

File streams watch folders; a single-file table is read through a glob that
matches exactly that file. A micro-batch stores the rows it changed in a folder
named after its number, in place of what is there, so a micro-batch that is
replayed takes effect once. Readers take the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.schemas import ARRIVAL_SCHEMA
from tillpoint.sources.warehouse import read_if_stored

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in executor memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a one-file glob."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and "[" not in p:
        return p[:-1] + "[" + p[-1] + "]"
    return p


def read_arrivals_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def store_changes(changed: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows that a micro-batch changed."""
    changed.write.mode("overwrite").parquet(f"{folder}/micro_batch={batch_id}")


def latest_rows(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """The latest version of each key (null is a key too); columns in the order of ``schema``."""
    versions = read_if_stored(spark, folder, f"{schema}, micro_batch bigint")
    values = [c for c in versions.columns if c not in [*keys, "micro_batch"]]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "micro_batch").alias("latest"))
    return latest.select(*keys, "latest.*").select(versions.drop("micro_batch").columns)
