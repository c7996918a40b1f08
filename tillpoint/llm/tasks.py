"""Small helpers the operators of this package share.

``with_columns`` runs a per-row Python function over Arrow batches inside
Spark's own partitions; ``frozen`` cuts lineage with a reliable checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillpoint.session import checkpoint_dir

Rows = Iterable[tuple]


def frozen(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, with no lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """The same rows as a Parquet table in the shared checkpoint folder.

    Smaller than a checkpoint where values repeat, and its size is known to the
    planner. It is deleted when the block ends, so results must be stored by then.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_buckets(df: DataFrame, rows_each: int) -> int:
    """How many buckets of about ``rows_each`` rows hold ``df`` (at least one)."""
    return max(1, -(-df.count() // rows_each))


def with_columns(
    df: DataFrame,
    inputs: Sequence[str],
    new: str,
    start: Callable[[], Callable[[Iterator[tuple]], Rows]],
    carry: Sequence[str] | None = None,
    rows_at_once: int | None = None,
) -> DataFrame:
    """Add the columns of the schema ``new``, computed in Python from ``inputs``.

    ``start()`` is called once per task and returns a function that takes an
    iterator of input tuples of one batch and yields one tuple per row, in
    order. ``carry`` names the columns to keep (all by default); a kept column
    with the name of a new one is replaced. ``rows_at_once`` cuts batches of
    long results.
    """
    new = StructType.fromDDL(new)
    taken = {f.name.lower() for f in new}
    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in taken]
    needed = list(dict.fromkeys([*carry, *inputs]))
    narrow = df.select([F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(needed)])
    kept = [needed.index(c) for c in carry]
    read = [needed.index(c) for c in inputs]
    out = StructType([narrow.schema[k] for k in kept] + list(new))
    types = [f.type for f in to_arrow_schema(StructType(list(new)))]
    names = [f.name for f in out]

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = rows_at_once or max(1, batch.num_rows)
        return (batch.slice(at, size) for at in range(0, max(1, batch.num_rows), size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in chain.from_iterable(map(parts, batches)):
            columns = [batch.column(k) for k in read]
            # One row at a time, so that only one text is held as a Python string.
            rows = (tuple(c[i].as_py() for c in columns) for i in range(batch.num_rows))
            made = list(zip(*work(rows), strict=True)) or [()] * len(types)
            arrays = [batch.column(k) for k in kept]
            arrays += [pa.array(v, type=t) for v, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    made = narrow.mapInArrow(run, out)
    return made.select(
        [F.col(f"c{k}").alias(c) for k, c in zip(kept, carry, strict=True)]
        + [F.col(f.name) for f in new]
    )
