"""Full rebuild of the star schema from raw invoice lines.

The lines are dealt out once, into the fact table's order. Repeated lines meet
there and are dropped, and the cleaned lines are frozen. The three
dimensions and the sales keys all read that copy, and the lines are joined to
the dimensions as stored, so that Spark knows their sizes. The copy is deleted
once the tables are stored; they are read back and counted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillpoint.operators.cleaning import clean_with_delivered, derive_revenue, normal_code
from tillpoint.operators.dimensions import LINE_ORDER, dim_customer, dim_date, dim_product, fact_lines, finish_fact
from tillpoint.operators.ordering import deal_in_ranges, in_ranges, number_ranges
from tillpoint.operators.quality import orphan_check
from tillpoint.operators.rfm import customer_rfm_view
from tillpoint.schemas import CLEAN_COLUMNS, LINE_COLUMNS
from tillpoint.session import freeze, temporary_checkpoints
from tillpoint.sources.warehouse import SCORES, Warehouse, warehouse_summary

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    warehouse: Warehouse
    summary: DataFrame
    orphan_rows: int


def distinct_in_order(raw: DataFrame) -> DataFrame:
    """Cleaned lines in ranges of ``LINE_ORDER``, with ``delivered_texts``; freeze them before they are numbered.

    The ranges go by the first columns of that order. Equal lines share them, so
    they are found without being dealt out a second time. Spark goes through all
    lines once to choose the ranges, so they are only cleaned afterwards.
    """
    dealt = deal_in_ranges(raw.select(*LINE_COLUMNS), LINE_ORDER[:4], derived={"stock_code": normal_code()})
    return derive_revenue(clean_with_delivered(dealt).drop("revenue").dropDuplicates())


def star_schema_of(lines: DataFrame, keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> dict[str, DataFrame]:
    """The four tables of cleaned lines that are frozen in ranges of ``LINE_ORDER``.

    ``keep`` gets each table's name and rows. It may store them and return the
    stored table, which the next ones then read.
    """
    products = keep("dim_product", dim_product(lines))
    customers = keep("dim_customer", dim_customer(lines))
    dates = keep("dim_date", dim_date(lines))
    numbered = number_ranges(lines, LINE_ORDER, "sales_key")
    fact = keep("fact_sales", finish_fact(fact_lines(numbered, products, customers)))
    return {"dim_product": products, "dim_customer": customers, "dim_date": dates, "fact_sales": fact}


def star_schema(clean: DataFrame) -> dict[str, DataFrame]:
    """The four warehouse tables derived from cleaned lines, not stored."""
    return star_schema_of(in_ranges(clean, LINE_ORDER))


def build_warehouse(raw: DataFrame, path: str, fingerprint: str = "", number: int = 1) -> BuildResult:
    """Clean raw invoice lines and replace the warehouse in the folder ``path``; report its sizes and orphans."""
    warehouse = Warehouse(raw.sparkSession, path.rstrip("/"))
    warehouse.describe_source(None)
    with temporary_checkpoints(raw.sparkSession):
        star_schema_of(freeze(distinct_in_order(raw).select(*CLEAN_COLUMNS)), warehouse.replace)
        warehouse.replace(SCORES, customer_rfm_view(warehouse.table("fact_sales")))
    warehouse.describe_source(fingerprint, number)
    orphans = orphan_check(warehouse.table("fact_sales")).first()["orphan_rows"]
    if orphans:
        log.warning("%d fact lines matched no product (null stock code)", orphans)
    return BuildResult(warehouse, warehouse_summary(warehouse), int(orphans))
