"""The stored warehouse: Parquet tables in one folder, replaced by each build.

A build overwrites every table and describes its source last, so a build that
was stopped half-way counts as none and is made again. Tables opened before
their folder is overwritten have to be opened again. Where other jobs may be
reading, builds therefore take turns with two folders: a new one overwrites the
last but one, and ``newest`` finds it once it is finished.

``sole_writer`` makes the jobs that write to one folder wait for each other.
"""

from __future__ import annotations

import fcntl
import os
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TABLES = ("dim_product", "dim_customer", "dim_date", "fact_sales")
# Derived from the fact table and stored beside it, so that views needn't score customers anew.
SCORES = "customer_scores"
# What a build was made from, and the tables that ``replace_together`` has ready for it.
SOURCE_SCHEMA = "fingerprint string, build string, number bigint"
READY_SCHEMA = "build string, name string"


_lock = threading.Lock()


@contextmanager
def sole_writer(path: str) -> Iterator[None]:
    """Wait until no other job writes to the folder ``path``, and keep others waiting meanwhile.

    Jobs of one application take turns in any case. Several applications do so
    on file systems that the driver has mounted, by a lock on the file
    ``path``.lock, which ends with the process. On other storage, only one
    application at a time may write to a folder.
    """
    address = urlparse(path)
    with _lock:
        if address.scheme not in ("", "file"):
            yield
            return
        file = f"{unquote(address.path) if address.scheme else path}.lock"
        os.makedirs(os.path.dirname(file), exist_ok=True)
        with open(file, "a") as held:
            fcntl.flock(held, fcntl.LOCK_EX)
            yield


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` in place of what is there; returns the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if it has never been written.

    Only a missing folder means "empty"; any other read error is raised, so a
    passing storage fault is never mistaken for a fresh start.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


@dataclass
class Warehouse:
    """The warehouse stored in the folder ``path``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table in place of the earlier one; returns the stored table."""
        return replace_table(rows, f"{self.path}/{name}")

    def _build(self) -> Row | None:
        return read_if_stored(self.spark, f"{self.path}/source", SOURCE_SCHEMA).first()

    def source(self) -> str | None:
        """Fingerprint of what the stored tables were built from; None without finished tables."""
        build = self._build()
        return build["fingerprint"] if build and not self._ready(build) else None

    def number(self) -> int:
        """Builds are numbered in the order in which they were made; 0 without a finished one."""
        build = self._build()
        return build["number"] or 1 if build else 0

    def describe_source(self, fingerprint: str | None, number: int = 1) -> None:
        """Record what the tables come from; None marks them as unfinished."""
        rows = [] if fingerprint is None else [(fingerprint, uuid.uuid4().hex, number)]
        self.replace("source", self.spark.createDataFrame(rows, SOURCE_SCHEMA).coalesce(1))

    def _ready(self, build: Row | None) -> list[str]:
        """Tables that are staged for this build but not all in place."""
        staged = read_if_stored(self.spark, f"{self.path}/ready", READY_SCHEMA).collect()
        return [t["name"] for t in staged if build and t["build"] == build["build"]]

    def _set_ready(self, build: Row, names: list[str]) -> None:
        rows = [(build["build"], name) for name in names]
        self.replace("ready", self.spark.createDataFrame(rows, READY_SCHEMA).coalesce(1))

    def replace_together(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables, which may be derived from those they replace.

        All are staged before the first is replaced. If the job stops later,
        ``finish_replacing`` completes it; until then the tables count as
        unfinished.
        """
        build = self._build()
        if build is None:
            raise ValueError(f"no finished build in {self.path}")
        for name, rows in tables.items():
            self.replace(f"staged/{name}", rows)
        self._set_ready(build, list(tables))
        self.finish_replacing()

    def finish_replacing(self) -> bool:
        """Put staged tables in place and empty the stage; False if none were ready."""
        build = self._build()
        names = self._ready(build)
        for name in names:
            self.replace(name, self.table(f"staged/{name}"))
        if names:
            self._set_ready(build, [])
            for name in names:
                self.replace(f"staged/{name}", self.spark.createDataFrame([], self.table(name).schema))
        return bool(names)

    def customer_scores(self) -> DataFrame:
        """RFM metrics and scores of every customer, stored with the build."""
        return self.table(SCORES)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def register(self, views: bool = True) -> None:
        """Register the tables, and optionally the three analytical views, as temp views."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        if views:
            from tillpoint.operators.views import register_views

            register_views(self.tables(), self.customer_scores())


def newest(folders: Sequence[Warehouse]) -> tuple[Warehouse, int, Warehouse]:
    """The folder with the latest build, that build's number, and the folder that the next build may overwrite."""
    numbered = sorted(((w.number(), n) for n, w in enumerate(folders)), reverse=True)
    return folders[numbered[0][1]], numbered[0][0], folders[numbered[-1][1]]


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """One row per stored table with its row count, read from storage."""
    counts = [
        warehouse.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def query_warehouse(warehouse: Warehouse, sql: str, views: bool = True) -> DataFrame:
    """Run ad-hoc SQL over the stored tables and registered views."""
    warehouse.register(views=views)
    return warehouse.spark.sql(sql)
