"""Ready-to-run jobs taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as Parquet
(``invoice_lines.parquet``, ``invoice_arrivals.parquet``,
``invoice_csv_lines.parquet``). Report jobs read the stored warehouse built
from that folder. It is built first where none is stored or the lines have
changed since, so reports share one build and never show outdated figures.
``warehouse_summary`` and ``query_warehouse`` open what is stored as it is.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import cleaning, cohorts, customer_forecast, customer_history, customers, demand, forecasts, near_names
from tillpoint.operators import products, quality, recommendations, rfm, sales, views
from tillpoint.plans.build import BuildResult
from tillpoint.plans.build import build_warehouse as _build
from tillpoint.plans.retention import forget_inactive_customers as _forget
from tillpoint.plans.versions import versioned_warehouse as _versioned
from tillpoint.session import freeze, temporary_checkpoints, warehouse_root
from tillpoint.sources.invoices import read_invoice_lines, source_fingerprint
from tillpoint.schemas import LINE_COLUMNS
from tillpoint.sources.warehouse import Warehouse, newest, replace_table, sole_writer
from tillpoint.sources.warehouse import query_warehouse as _query
from tillpoint.sources.warehouse import warehouse_summary as _summary


def lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/invoice_lines.parquet"


def arrivals_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/invoice_arrivals.parquet"


def csv_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/invoice_csv_lines.parquet"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, lines_path(data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_invoice_lines(raw_lines(spark, data_dir))


def warehouse_location(spark: SparkSession, data_dir: str, flavour: str = "lines") -> str:
    """Storage folder of the warehouse built from ``data_dir`` (one per source)."""
    address = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(address.encode()).hexdigest()[:16]
    return f"{warehouse_root(spark)}/{flavour}-{tag}"


# The build that each application has registered last.
_opened: dict[str, tuple[str, int]] = {}


def _folders(spark: SparkSession, data_dir: str) -> list[Warehouse]:
    """Builds take turns with these, so that jobs can go on reading the one before."""
    return [Warehouse(spark, warehouse_location(spark, data_dir, flavour)) for flavour in ("lines", "lines-2")]


def _build_next(spark: SparkSession, data_dir: str, fingerprint: str) -> BuildResult:
    _, number, free = newest(_folders(spark, data_dir))
    return _build(raw_lines(spark, data_dir), free.path, fingerprint, number + 1)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild from invoice_lines; one row per stored table with its row count."""
    with sole_writer(warehouse_location(spark, data_dir)):
        return _build_next(spark, data_dir, source_fingerprint(spark, lines_path(data_dir))).summary


def warehouse(spark: SparkSession, data_dir: str, as_stored: bool = False) -> Warehouse:
    """The stored warehouse of ``data_dir`` with its tables and views registered.

    It is built first if the lines have changed since the last build, or, with
    ``as_stored``, only if there has never been one.
    """
    with sole_writer(warehouse_location(spark, data_dir)):
        stored, number, _ = newest(_folders(spark, data_dir))
        current = source_fingerprint(spark, lines_path(data_dir))
        if not number or not as_stored and stored.source() != current:
            stored, number = _build_next(spark, data_dir, current).warehouse, number + 1
        application = spark.sparkContext.applicationId
        if _opened.get(application) != (stored.path, number):
            stored.register()
            _opened[application] = stored.path, number
        return stored


def _fact(spark, data_dir):
    return warehouse(spark, data_dir).table("fact_sales")


def _fact_products(spark, data_dir):
    wh = warehouse(spark, data_dir)
    return wh.table("fact_sales"), wh.table("dim_product")


# Cleaning and profiling -------------------------------------------------------


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, flagged invoice lines with revenue."""
    return clean_lines(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten data-quality counts of the uncleaned lines."""
    return quality.quality_report(raw_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each removing cleaning step."""
    return cleaning.cleaning_audit(raw_lines(spark, data_dir))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range, net revenue and anonymous share of the cleaned lines."""
    return cleaning.clean_summary(clean_lines(spark, data_dir))


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines without a product key."""
    return quality.orphan_check(_fact(spark, data_dir))


# Warehouse tables -------------------------------------------------------------


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).table("dim_product")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).table("dim_customer")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).table("dim_date")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir)


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored table with its row count, read from storage."""
    return _summary(warehouse(spark, data_dir, as_stored=True))


def query_warehouse(spark: SparkSession, data_dir: str, sql: str | None = None) -> DataFrame:
    """Ad-hoc SQL over the stored tables and views; by default a preview of monthly KPIs."""
    sql = sql or "SELECT * FROM monthly_kpi_view ORDER BY month_start LIMIT 5"
    return _query(warehouse(spark, data_dir, as_stored=True), sql)


# Sales reports ----------------------------------------------------------------


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.overall_kpis(_fact(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue(_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(*_fact_products(spark, data_dir))


def top_products_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_all(*_fact_products(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_country(_fact(spark, data_dir))


def avg_order_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_order_value_by_country(_fact(spark, data_dir))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_hour(_fact(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_weekday(_fact(spark, data_dir))


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_hour_revenue(_fact(spark, data_dir))


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_monthly_revenue(_fact(spark, data_dir))


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cancellation_rate_by_country(_fact(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_return_rates(*_fact_products(spark, data_dir))


def product_return_rates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_return_rates(*_fact_products(spark, data_dir), n=None)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.month_over_month(_fact(spark, data_dir))


def monthly_kpis_with_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_kpis_with_growth(_fact(spark, data_dir))


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_markets(_fact(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_per_country(*_fact_products(spark, data_dir))


def top_products_per_country_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_per_country_all(*_fact_products(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_scorecard(*_fact_products(spark, data_dir))


# Customer reports -------------------------------------------------------------


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_value(_fact(spark, data_dir))


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_value_ranking(_fact(spark, data_dir))


def customer_value_ranking_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_value_ranking_all(_fact(spark, data_dir))


def top_decile_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_decile_revenue_share(_fact(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_gaps(_fact(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_intervals(_fact(spark, data_dir))


def purchase_intervals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_intervals_all(_fact(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_fact(spark, data_dir))


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_pivot(cohorts.cohort_retention(_fact(spark, data_dir)))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_fact(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(_fact(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_summary(rfm.rfm_segments(_fact(spark, data_dir)))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    fact = wh.table("fact_sales")
    return customers.customer_profile(fact, wh.table("dim_customer"), rfm.rfm_segments(fact))


# Views ------------------------------------------------------------------------


def monthly_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    df = views.monthly_kpi_view(_fact(spark, data_dir))
    df.createOrReplaceTempView("monthly_kpi_view")
    return df


def customer_rfm_view(spark: SparkSession, data_dir: str) -> DataFrame:
    df = warehouse(spark, data_dir).customer_scores()
    df.createOrReplaceTempView("customer_rfm_view")
    return df


def product_performance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    df = views.product_performance_view(*_fact_products(spark, data_dir))
    df.createOrReplaceTempView("product_performance_view")
    return df


# CSV exports and multi-source builds -------------------------------------------

from tillpoint.plans import loads as _loads
from tillpoint.sources import csv_export as _csv
from tillpoint.sources.invoices import read_csv_lines as _read_csv_lines
from tillpoint.sources.invoices import read_invoice_arrivals as _read_arrivals


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_csv_lines(spark, csv_lines_path(data_dir))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_arrivals(spark, arrivals_path(data_dir))


def read_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines parsed from the CSV export lines (malformed lines left out)."""
    return _csv.read_invoice_csv(csv_lines(spark, data_dir)).lines


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines that can't be parsed, stored in quarantine and read back."""
    with temporary_checkpoints(spark):
        bad = _loads.parse_frozen(csv_lines(spark, data_dir)).bad_lines
        return replace_table(bad, warehouse_location(spark, data_dir, "quarantine"))


def csv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads.csv_quality_report(csv_lines(spark, data_dir))


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild from the CSV exports; table sizes plus the quarantined line count."""
    root = warehouse_location(spark, data_dir, "csv")
    with sole_writer(root):
        fp = source_fingerprint(spark, csv_lines_path(data_dir))
        return _loads.csv_to_warehouse(csv_lines(spark, data_dir), root, fp).summary()


def build_warehouse_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild from loaded lines, CSV exports and all delivered batches."""
    root = warehouse_location(spark, data_dir, "all")
    with sole_writer(root):
        paths = [lines_path(data_dir), csv_lines_path(data_dir), arrivals_path(data_dir)]
        fp = source_fingerprint(spark, *paths)
        result = _loads.build_all_sources(
            raw_lines(spark, data_dir),
            csv_lines(spark, data_dir),
            arrivals(spark, data_dir),
            root,
            fp,
        )
        return result.summary()


# Approximate, sampled and learned reports ----------------------------------------

from tillpoint.operators import approximate as _approx


def approx_overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_overall_kpis(_fact(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_monthly_active_customers(_fact(spark, data_dir))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_cohort_retention(_fact(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_rfm_scores(rfm.rfm_metrics(_fact(spark, data_dir)))


def approx_customer_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_customer_deciles(_fact(spark, data_dir))


def sampled_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.sampled_revenue_by_country(_fact(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_top_products(*_fact_products(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_clusters(rfm.rfm_metrics(_fact(spark, data_dir)))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together on one invoice."""
    return products.product_affinity(*_fact_products(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes that share descriptions, directly or through others."""
    return products.product_identity_groups(clean_lines(spark, data_dir))


def return_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale that each cancelled line most likely reverses."""
    return products.return_origins(clean_lines(spark, data_dir))


def return_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units settled against the units each customer bought, first in, first out."""
    return products.return_settlement(clean_lines(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product's price changed for good."""
    return products.price_history(clean_lines(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to return after each purchase."""
    return customers.repurchase_curve(_fact(spark, data_dir))


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and segment of every customer in every month."""
    return customer_history.customer_profile_history(_fact(spark, data_dir))


def repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer buys again within 30 days, with a backtest."""
    return forecasts.repurchase_forecast(_fact(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase days and revenue expected of each customer in the next 90 days, with a backtest."""
    return customer_forecast.customer_value_forecast(_fact(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product will sell in the next 28 days and the stock that covers them, with a backtest."""
    return demand.demand_forecast(clean_lines(spark, data_dir))


def near_equal_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product descriptions that are almost the same."""
    return near_names.near_equal_products(clean_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products to offer each customer that they haven't bought yet, with a backtest."""
    return recommendations.product_recommendations(clean_lines(spark, data_dir))


def forget_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse that knows no customer inactive for over a year; lines and revenue per month.

    It has a folder of its own, so that the other reports keep all customers.
    """
    root = warehouse_location(spark, data_dir, "active")
    with sole_writer(root):
        built = _build(raw_lines(spark, data_dir), root, source_fingerprint(spark, lines_path(data_dir)))
        return _forget(built.warehouse)


def versioned_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse that keeps earlier versions of products and customers."""
    root = warehouse_location(spark, data_dir, "versioned")
    with sole_writer(root):
        return _versioned(clean_lines(spark, data_dir), root)


# Incremental loads and streams ---------------------------------------------------

from tillpoint.operators import feed as _feed
from tillpoint.plans.incremental import IncrementalWarehouse
from tillpoint.streaming import jobs as _stream


def incremental_warehouse(spark: SparkSession, data_dir: str) -> IncrementalWarehouse:
    """The incremental warehouse of ``data_dir`` with every delivered batch applied."""
    fp = source_fingerprint(spark, lines_path(data_dir), arrivals_path(data_dir))
    root = warehouse_location(spark, data_dir, "inc-" + fp[:12])
    with sole_writer(root):
        wh = IncrementalWarehouse(spark, root)
        wh.initialize(raw_lines(spark, data_dir))
        wh.apply_batches(arrivals(spark, data_dir))
        return wh


def incremental_invoice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines after merging every delivered batch into the warehouse."""
    return incremental_warehouse(spark, data_dir).clean_lines()


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_warehouse(spark, data_dir).dim_product()


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_warehouse(spark, data_dir).dim_customer()


def restated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = incremental_warehouse(spark, data_dir)
    return _feed.restated_monthly_revenue(wh.initial_clean_lines(), wh.clean_lines())


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged warehouse against its sources, by month.

    Unmatched lines are stored under ``reconciliation`` beside the warehouse.
    """
    wh = incremental_warehouse(spark, data_dir)
    delivered = arrivals(spark, data_dir).select(*LINE_COLUMNS)
    source = cleaning.clean_invoice_lines(raw_lines(spark, data_dir).unionByName(delivered))
    codes = wh.dim_product().select("product_key", "stock_code")
    stored = wh.fact_sales().drop("stock_code").join(codes, "product_key", "left")
    found = freeze(_feed.matched_by_month(_feed.line_differences(source, stored)))
    replace_table(found.where("missing_lines + surplus_lines > 0"), f"{wh.root}/reconciliation")
    return _feed.monthly_reconciliation(found)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = incremental_warehouse(spark, data_dir)
    return _feed.segment_migration(rfm.rfm_segments(wh.initial_fact()), rfm.rfm_segments(wh.fact_sales()))


def streaming_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed.batch_audit(raw_lines(spark, data_dir), arrivals(spark, data_dir))


def _stream_root(spark, data_dir, name):
    fp = source_fingerprint(spark, lines_path(data_dir), arrivals_path(data_dir))
    return warehouse_location(spark, data_dir, f"stream-{name}-{fp[:12]}")


def streaming_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "clean")
    with sole_writer(root):
        return _stream.streaming_clean_lines(spark, arrivals_path(data_dir), root)


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "monthly")
    with sole_writer(root):
        return _stream.streaming_monthly_revenue(spark, arrivals_path(data_dir), root)


def streaming_hourly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "hourly")
    with sole_writer(root):
        return _stream.streaming_hourly_country_revenue(spark, arrivals_path(data_dir), root)


def streaming_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "activity")
    with sole_writer(root):
        return _stream.streaming_customer_activity(spark, raw_lines(spark, data_dir), arrivals_path(data_dir), root)


def streaming_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "fact")
    with sole_writer(root):
        return _stream.streaming_fact_sales(spark, raw_lines(spark, data_dir), arrivals_path(data_dir), root)


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report and view of the stored warehouse in one run; (report, row_count)."""
    from tillpoint.plans.analysis import analysis_run as _run

    wh = warehouse(spark, data_dir)
    folder = f"{wh.path}/analysis"
    with sole_writer(folder):
        return _run(wh, folder)
