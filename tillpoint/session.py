"""Session settings the library relies on.

Lineage is cut with reliable ``checkpoint()`` into the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when no folder is configured
(a test or a laptop session) is one chosen next to Spark's own warehouse
directory, which on a cluster is shared storage as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tillpoint.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only where none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


_made: ContextVar[list[DataFrame] | None] = ContextVar("made", default=None)


def freeze(df: DataFrame) -> DataFrame:
    """The same rows in a reliable checkpoint, with no lineage."""
    checkpoint_dir(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    made = _made.get()
    if made is not None:
        made.append(frozen)
    return frozen


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints that ``freeze`` makes inside when the block ends.

    For blocks that store their results; DataFrames that still read such a
    checkpoint fail afterwards.
    """
    made: list[DataFrame] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for frozen in made:
            file = frozen._jdf.queryExecution().logical().rdd().getCheckpointFile()
            if file.isDefined():
                path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file.get())
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which stored warehouses live.

    ``spark.tillpoint.warehouse.dir`` if set, else a ``tillpoint`` folder in
    Spark's warehouse directory.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillpoint"
