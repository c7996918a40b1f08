"""Incremental warehouse: apply delivered batches to a stored build.

One folder holds:

* ``base``: the star schema of the lines loaded first;
* ``lines``: every cleaned line with its sales key and the texts that cleaning
  changed, one partition for each batch (0: the lines loaded first);
* ``keyed``: for each time that keys were given, what the batches since the
  last time add to the dimensions and the fact table;
* ``progress``: the last batch applied, and the last one whose products and
  customers have their keys.

Every write replaces a folder that is named after its batch, and only then is
the progress noted, so a step that was stopped is simply done again. A line
belongs to the first batch that delivers it, and its sales key follows from
batch and content. Batches may therefore be applied one by one or many at
once, with the same result.

Products and customers get keys when the last delivered batch is applied:
new ones follow the existing keys in ascending order, wherever a run stopped in
between. Dimension attributes are the most frequent value over all lines, from
counts that are kept with the keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.operators.cleaning import DELIVERED, clean_with_delivered, delivered_texts, derive_revenue
from tillpoint.operators.dimensions import LINE_ORDER, dim_date, fact_lines, finish_fact
from tillpoint.operators.ordering import number_ranges, with_positions
from tillpoint.plans.build import distinct_in_order, star_schema_of
from tillpoint.schemas import CLEAN_COLUMNS, CLEAN_LINE_SCHEMA, LINE_COLUMNS
from tillpoint.session import freeze, temporary_checkpoints
from tillpoint.sources.warehouse import Warehouse, read_if_stored, replace_table

# Revenue and identity follow from the other columns, so they aren't stored.
_LINES = T.StructType(
    [f for f in CLEAN_LINE_SCHEMA.fields if f.name != "revenue"]
    + [T.StructField(name, T.StringType()) for name in DELIVERED.values()]
    + [T.StructField("sales_key", T.LongType()), T.StructField("batch_no", T.LongType())]
)
_PROGRESS = "applied bigint, keyed bigint"
# Dimension, its key, its attribute.
_MEMBERS = (("product", "stock_code", "description"), ("customer", "customer_id", "country"))


def line_identity(df: DataFrame, texts: Mapping[str, Column] = MappingProxyType({})) -> DataFrame:
    """Add ``line_id``: half of the SHA-256 of the eight raw columns (nulls omitted, so null != '').

    Lines are equal exactly if ``drop_exact_duplicates`` says so: times count to
    the microsecond, and a price of minus zero is zero. Digests can't be
    compressed and are most of what a merge compares; 16 bytes tell any number
    of lines apart. ``texts`` gives columns that ``df`` only has in another form.
    """
    exact = {
        "invoice_date": F.col("invoice_date").cast("string"),
        "unit_price": F.when(F.col("unit_price") == 0, F.lit(0.0)).otherwise(F.col("unit_price")),
    }
    columns = [(exact | dict(texts)).get(c, F.col(c)).alias(c) for c in LINE_COLUMNS]
    return df.withColumn("line_id", F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32)))


class IncrementalWarehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = Warehouse(spark, f"{self.root}/base")

    # progress ------------------------------------------------------------------

    def _progress(self) -> tuple[int | None, int | None]:
        """(last batch applied, last batch with keys); None before the start."""
        notes = read_if_stored(self.spark, f"{self.root}/progress", _PROGRESS)
        return tuple(notes.agg(F.max("applied"), F.max("keyed")).first())

    def _note(self, applied: int, keyed: int) -> None:
        note = self.spark.createDataFrame([(applied, keyed)], _PROGRESS)
        note.coalesce(1).write.mode("append").parquet(f"{self.root}/progress")

    def last_batch(self) -> int | None:
        return self._progress()[0]

    # state ---------------------------------------------------------------------

    def _lines(self, after: int = -1, through: int | None = None) -> DataFrame:
        lines = derive_revenue(self.spark.read.schema(_LINES).parquet(f"{self.root}/lines")).where(F.col("batch_no") > after)
        return lines.where(F.col("batch_no") <= (self.last_batch() if through is None else through))

    def _keyed(self, name: str) -> DataFrame:
        """What the start and every round of keys since then add to ``name``."""
        keyed = self.spark.read.option("basePath", f"{self.root}/keyed/{name}").parquet(f"{self.root}/keyed/{name}")
        return keyed.where(F.col("through") <= self._progress()[1]).drop("through")

    def clean_lines(self) -> DataFrame:
        return self._lines().select(*CLEAN_COLUMNS)

    def initial_clean_lines(self) -> DataFrame:
        return self._lines(through=0).select(*CLEAN_COLUMNS)

    def initial_fact(self) -> DataFrame:
        return self.base.table("fact_sales")

    def new_fact(self) -> DataFrame:
        """Fact rows of the batches applied since the start."""
        return finish_fact(self._keyed("fact_sales"))

    def fact_sales(self) -> DataFrame:
        return self.initial_fact().unionByName(self.new_fact())

    def _dimension(self, name: str, key: str, attribute: str) -> DataFrame:
        """Members with their keys and most frequent attribute (ties: the smallest, null first)."""
        counts = self._keyed(f"{name}_counts").groupBy(key, attribute).agg(F.sum("n").alias("n"))
        order = F.struct((-F.col("n")).alias("n"), F.col(attribute).alias("value"))
        best = counts.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("_best"))
        keys = self._keys(name, key)
        return keys.join(best, keys[key].eqNullSafe(best["_key"])).select(f"{name}_key", key, F.col("_best.value").alias(attribute))

    def _keys(self, name: str, key: str) -> DataFrame:
        first = self.base.table(f"dim_{name}").select(f"{name}_key", key)
        return first.unionByName(self._keyed(f"{name}_keys"))

    def dim_product(self) -> DataFrame:
        return self._dimension(*_MEMBERS[0])

    def dim_customer(self) -> DataFrame:
        return self._dimension(*_MEMBERS[1])

    def dim_date(self) -> DataFrame:
        return dim_date(self.clean_lines())

    # writing -------------------------------------------------------------------

    def _add(self, name: str, rows: DataFrame, through: int) -> None:
        replace_table(rows, f"{self.root}/keyed/{name}/through={through}")

    def _store_lines(self, lines: DataFrame) -> None:
        """Write numbered lines, each batch in place of its own partition."""
        writer = lines.select(*_LINES.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_no").parquet(f"{self.root}/lines")

    def initialize(self, raw: DataFrame) -> None:
        """Start from a full build of ``raw`` (no-op when already started)."""
        if self.last_batch() is not None:
            return
        with temporary_checkpoints(self.spark):
            ordered = freeze(distinct_in_order(raw))
            star_schema_of(ordered, self.base.replace)
            self._store_lines(number_ranges(ordered, LINE_ORDER, "sales_key").withColumn("batch_no", F.lit(0).cast("bigint")))
            self._count_members(ordered, 0)
            for name, key, _ in _MEMBERS:
                self._add(f"{name}_keys", self.base.table(f"dim_{name}").select(f"{name}_key", key).limit(0), 0)
            self._add("fact_sales", self.initial_fact().limit(0), 0)
        self._note(0, 0)

    def _count_members(self, lines: DataFrame, through: int) -> None:
        """Store how many lines carry each attribute of a product or customer."""
        for name, key, attribute in _MEMBERS:
            known = lines if name == "product" else lines.where(F.col(key).isNotNull())
            self._add(f"{name}_counts", known.groupBy(key, attribute).agg(F.count(F.lit(1)).alias("n")), through)

    def apply_batches(self, arrivals: DataFrame, through: int | None = None) -> int:
        """Apply every pending batch in batch_no order; returns the last one applied.

        With ``through``, later batches stay pending, and new products and
        customers wait for their keys until the last delivered one is applied.
        """
        delivered = arrivals.agg(F.max("batch_no")).first()[0] or 0
        self.add_lines(arrivals, delivered if through is None else min(through, delivered))
        if self.last_batch() >= delivered:
            self.give_keys()
        return self.last_batch()

    def add_lines(self, arrivals: DataFrame, last: int) -> None:
        """Store the new lines of the pending batches up to ``last``."""
        done, keyed = self._progress()
        if last > done:
            pending = arrivals.where((F.col("batch_no") > done) & (F.col("batch_no") <= last))
            with temporary_checkpoints(self.spark):
                self._store_lines(self._new_lines(pending, done))
            self._note(last, keyed)

    def _new_lines(self, arrivals: DataFrame, done: int) -> DataFrame:
        """Cleaned and numbered lines that no batch up to ``done`` has delivered."""
        first = line_identity(arrivals).groupBy("line_id", *LINE_COLUMNS).agg(F.min("batch_no").alias("batch_no"))
        stored = self._lines(through=done)
        fresh = first.join(line_identity(stored, delivered_texts()).select("line_id"), "line_id", "left_anti")
        above = stored.agg(F.coalesce(F.max("sales_key"), F.lit(0)).alias("_above"))
        order = [("batch_no", True, True), *LINE_ORDER]
        placed = with_positions(clean_with_delivered(fresh, "batch_no"), order, "_place")
        # A single row meets all lines.
        return placed.crossJoin(F.broadcast(above)).withColumn("sales_key", F.col("_above") + F.col("_place"))

    def give_keys(self) -> None:
        """Give keys to new products and customers, and add the lines applied since the last time to the fact table."""
        through, keyed = self._progress()
        if through > keyed:
            with temporary_checkpoints(self.spark):
                self._add_keyed(keyed, through)
            self._note(through, through)

    def _add_keyed(self, keyed: int, through: int) -> None:
        lines = self._lines(after=keyed, through=through)
        self._count_members(lines, through)
        all_keys = {}
        for name, key, _ in _MEMBERS:
            known = self._keys(name, key)
            members = lines.select(key).distinct()
            if name == "customer":
                members = members.where(F.col(key).isNotNull())
            new = members.join(known.select(F.col(key).alias("_known")), F.col(key).eqNullSafe(F.col("_known")), "left_anti")
            above = known.agg(F.coalesce(F.max(f"{name}_key"), F.lit(0)).alias("_above"))
            placed = with_positions(new, [(key, True, True)], "_place").crossJoin(F.broadcast(above))
            new = freeze(placed.select((F.col("_above") + F.col("_place")).alias(f"{name}_key"), key))
            self._add(f"{name}_keys", new, through)
            all_keys[name] = known.unionByName(new)
        self._add("fact_sales", finish_fact(fact_lines(lines, all_keys["product"], all_keys["customer"])), through)


# SQL statements of the merged result, for checking against an independent engine:
# the same cleaning applied once to loaded lines plus every delivered line.
def _reference_sql():
    from tillpoint.operators.cleaning import CLEANED_LINES_CTES
    from tillpoint.operators.dimensions import STAR_SCHEMA_CTES

    cols = ", ".join(LINE_COLUMNS)
    union = f"(SELECT {cols} FROM invoice_lines UNION ALL SELECT {cols} FROM invoice_arrivals) AS src"
    base = CLEANED_LINES_CTES.replace("{source}", "invoice_lines") + "," + STAR_SCHEMA_CTES
    merged = (
        CLEANED_LINES_CTES.replace("{source}", union)
        .replace("dedup", "dedup_all")
        .replace("cleaned AS", "cleaned_all AS")
    )
    prefix = "WITH " + base + "," + merged
    return {
        "incremental_invoice_load": prefix + "\nSELECT * FROM cleaned_all",
        "dim_product_upsert": prefix
        + """,
allcount AS (SELECT stock_code, description, count(*) AS n FROM cleaned_all GROUP BY stock_code, description),
allbest AS (SELECT stock_code, description FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC NULLS FIRST) AS rn
    FROM allcount) WHERE rn = 1),
newcodes AS (SELECT DISTINCT stock_code FROM cleaned_all c
             WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.stock_code IS NOT DISTINCT FROM c.stock_code)),
keys AS (SELECT product_key, stock_code FROM dim_product
         UNION ALL SELECT CAST((SELECT coalesce(max(product_key), 0) FROM dim_product)
                               + row_number() OVER (ORDER BY stock_code ASC NULLS LAST) AS BIGINT), stock_code
         FROM newcodes)
SELECT k.product_key, k.stock_code, b.description
FROM keys k LEFT JOIN allbest b ON k.stock_code IS NOT DISTINCT FROM b.stock_code""",
        "dim_customer_upsert": prefix
        + """,
allcount AS (SELECT customer_id, country, count(*) AS n FROM cleaned_all WHERE customer_id IS NOT NULL
             GROUP BY customer_id, country),
allbest AS (SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC NULLS FIRST) AS rn
    FROM allcount) WHERE rn = 1),
newcust AS (SELECT DISTINCT customer_id FROM cleaned_all c WHERE customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM dim_customer)),
keys AS (SELECT customer_key, customer_id FROM dim_customer
         UNION ALL SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM dim_customer)
                               + row_number() OVER (ORDER BY customer_id) AS BIGINT), customer_id
         FROM newcust)
SELECT k.customer_key, k.customer_id, b.country FROM keys k LEFT JOIN allbest b ON k.customer_id = b.customer_id""",
        "restated_monthly_revenue": prefix
        + """,
b AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, count(*) AS lines_before,
             sum(CAST(revenue AS DECIMAL(24,6))) AS rb FROM cleaned WHERE NOT is_cancellation GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, count(*) AS lines_after,
             sum(CAST(revenue AS DECIMAL(24,6))) AS ra FROM cleaned_all WHERE NOT is_cancellation GROUP BY 1)
SELECT coalesce(a.month_start, b.month_start) AS month_start,
       CAST(coalesce(lines_before, 0) AS BIGINT) AS lines_before, CAST(coalesce(rb, 0) AS DOUBLE) AS revenue_before,
       CAST(coalesce(lines_after, 0) AS BIGINT) AS lines_after, CAST(coalesce(ra, 0) AS DOUBLE) AS revenue_after,
       CAST(coalesce(ra, 0) - coalesce(rb, 0) AS DOUBLE) AS revenue_change
FROM a FULL JOIN b ON a.month_start = b.month_start ORDER BY 1""",
        "streaming_customer_activity": prefix
        + """
SELECT customer_id, count(DISTINCT invoice_no) AS orders, CAST(sum(CAST(revenue AS DECIMAL(24,6))) AS DOUBLE) AS revenue,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM cleaned_all WHERE NOT is_cancellation AND customer_id IS NOT NULL GROUP BY customer_id""",
    }


REFERENCE_SQL = _reference_sql()
