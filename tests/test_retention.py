"""Inactive customers leave every stored table, also when the job is stopped on the way."""

import datetime as dt
import shutil

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import raw_lines, rows
from tillpoint.plans import jobs
from tillpoint.plans.build import build_warehouse
from tillpoint.plans.retention import forget_inactive_customers
from tillpoint.sources.warehouse import Warehouse

LINES = [
    ("1", "A", "MUG", 2, "2022-01-05 10:00", 5.0, 7001, "Norway"),
    ("2", "B", "BOWL", 1, "2022-01-10 10:00", 20.0, 7002, "Norway"),
    ("3", "A", "MUG", 1, "2022-01-20 10:00", 5.0, None, "Sweden"),
    ("4", "A", "MUG", 1, "2022-03-01 23:00", 5.0, 7003, "Sweden"),  # 365 days before the last line
    ("5", "A", "MUG", 1, "2022-02-28 10:00", 5.0, 7004, "Sweden"),  # 366 days
    ("C6", "B", "BOWL", -1, "2023-02-01 10:00", 20.0, 7002, "Norway"),  # a return counts as activity
    ("7", None, "GIFT", 1, "2023-03-01 10:00", None, 7005, None),
]
JANUARY, FEBRUARY, MARCH = (dt.date(2022, m, 1) for m in (1, 2, 3))
REPORT = {
    (JANUARY, 3, 35.0, 1, 1),
    (FEBRUARY, 1, 5.0, 1, 0),
    (MARCH, 1, 5.0, 0, 1),
    (dt.date(2023, 2, 1), 1, -20.0, 0, 1),
    (dt.date(2023, 3, 1), 1, 0.0, 0, 1),
}
COLUMNS = ("month_start", "fact_lines", "revenue", "forgotten_lines", "known_customers")


def mentioned(spark, path):
    """Every customer id in any Parquet file below ``path``."""
    files = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).schema("customer_id bigint").parquet(path)
    return {i for (i,) in rows(files, "customer_id") if i is not None}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    return build_warehouse(raw_lines(spark, LINES), str(tmp_path_factory.mktemp("original")), "lines").warehouse.path


@pytest.fixture()
def built(spark, scratch, original):
    return Warehouse(spark, shutil.copytree(original, f"{scratch}/copy"))


def test_only_the_identity_goes(spark, built):
    kept = ("sales_key", "invoice_no", "product_key", "date_key", "quantity", "revenue")
    before, keys = set(rows(built.table("fact_sales"), *kept)), dict(rows(built.table("dim_customer"), "customer_id", "customer_key"))
    assert set(rows(forget_inactive_customers(built), *COLUMNS)) == REPORT
    assert mentioned(spark, built.path) == {7002, 7003, 7005}
    assert set(rows(built.table("fact_sales"), *kept)) == before
    assert dict(rows(built.table("dim_customer"), "customer_id", "customer_key")) == {c: keys[c] for c in (7002, 7003, 7005)}
    assert {k for (k,) in rows(built.table("fact_sales"), "customer_key")} == {None, keys[7002], keys[7003], keys[7005]}
    again = forget_inactive_customers(built)
    assert {r[:3] + (0,) + r[4:] for r in REPORT} == set(rows(again, *COLUMNS))


# Four tables are staged, declared ready, put in place, declared done and emptied.
@pytest.mark.parametrize("stop", [1, 4, 5, 6, 9, 10, 12])
def test_a_stop_at_any_write_loses_nothing(spark, built, monkeypatch, stop):
    replace, writes = Warehouse.replace, []

    def stopping(self, name, table):
        writes.append(name)
        if len(writes) == stop:
            # An overwrite deletes the old table first.
            replace(self, name, spark.createDataFrame([], table.schema))
            raise InterruptedError
        return replace(self, name, table)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace", stopping)
        with pytest.raises(InterruptedError):
            forget_inactive_customers(built)
    found = set(rows(forget_inactive_customers(built), *COLUMNS))
    # Once all tables are in place, the job was complete and the next run forgets no further line.
    assert found == (REPORT if stop < 10 else {r[:3] + (0,) + r[4:] for r in REPORT})
    assert mentioned(spark, built.path) == {7002, 7003, 7005} and built.source() == "lines"


def test_half_replaced_tables_count_as_unfinished(spark, built, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "finish_replacing", lambda self: False)
        with pytest.raises(AnalysisException):  # the report table isn't in place yet
            forget_inactive_customers(built).collect()
    assert built.source() is None
    # A new build makes the staged tables void.
    again = build_warehouse(raw_lines(spark, LINES[:3]), built.path, "fewer").warehouse
    assert again.source() == "fewer" and not again.finish_replacing() and again.table("fact_sales").count() == 3


def test_without_a_build_there_is_nothing_to_change(spark, built):
    built.describe_source(None)
    with pytest.raises(ValueError, match="no finished build"):
        forget_inactive_customers(built)


def test_reports_keep_all_customers(spark, scratch):
    raw_lines(spark, LINES).write.parquet(jobs.lines_path(scratch))
    for _ in range(2):
        assert set(rows(jobs.forget_inactive_customers(spark, scratch), *COLUMNS)) == REPORT
    assert jobs.dim_customer(spark, scratch).count() == 5
