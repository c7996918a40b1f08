"""Streams end where a batch cleaning of all delivered lines ends, across restarts."""

import os

from tests.helpers import arrivals, rows
from tests.test_incremental import BASE, DELIVERED
from tests.helpers import raw_lines
from tillpoint.operators.cleaning import clean_invoice_lines
from tillpoint.schemas import CLEAN_COLUMNS, LINE_COLUMNS
from tillpoint.streaming import jobs as streaming


def _bag(df):
    return sorted((tuple(r) for r in df.select(*CLEAN_COLUMNS).collect()), key=repr)


def test_clean_stream_is_exactly_once(spark, scratch):
    path = f"{scratch}/arrivals"
    arrivals(spark, DELIVERED).write.parquet(path)
    first = _bag(streaming.streaming_clean_lines(spark, path, f"{scratch}/s"))
    again = _bag(streaming.streaming_clean_lines(spark, path, f"{scratch}/s"))
    expected = _bag(clean_invoice_lines(spark.read.parquet(path).select(*LINE_COLUMNS)))
    assert first == again == expected


def test_monthly_and_hourly_streams(spark, scratch):
    path = f"{scratch}/arrivals"
    arrivals(spark, DELIVERED).write.parquet(path)
    monthly = sorted(rows(streaming.streaming_monthly_revenue(spark, path, f"{scratch}/m"), "month_start", "revenue", "orders"))
    # The redelivered loaded line counts here: this stream sees arrivals only.
    assert [(m.isoformat(), r, o) for m, r, o in monthly] == [("2023-01-01", 6.0, 1), ("2024-01-01", 10.0, 2)]
    hourly = sorted(rows(streaming.streaming_hourly_country_revenue(spark, path, f"{scratch}/h"), "country", "lines"))
    assert hourly == [("Denmark", 1), ("Finland", 2), ("Norway", 1)]


def test_hourly_stream_restarts_between_its_two_commits(spark, scratch):
    path = f"{scratch}/arrivals"
    arrivals(spark, DELIVERED).write.parquet(path)
    before = sorted(streaming.streaming_hourly_country_revenue(spark, path, f"{scratch}/h").collect())
    # As if stopped after the table's commit and before the stream's own.
    commits = f"{scratch}/h/_checkpoints/hourly_country/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    arrivals(spark, [(9, 4, ("9", "D", "DISH", 2, "2023-01-05 10:30", 5.0, 10, "Norway"))]).write.mode("append").parquet(path)
    after = sorted(streaming.streaming_hourly_country_revenue(spark, path, f"{scratch}/h").collect())
    changed = [r for r in after if r not in before]
    assert [(r.country, r.lines, r.revenue) for r in changed] == [("Norway", 2, 16.0)]
    assert len(after) == len(before)


def test_fact_stream_adds_only_new_lines(spark, scratch):
    path = f"{scratch}/arrivals"
    arrivals(spark, DELIVERED).write.parquet(path)
    facts = streaming.streaming_fact_sales(spark, raw_lines(spark, BASE), path, f"{scratch}/f")
    assert facts.count() == 4
    assert min(r.sales_key for r in facts.collect()) > len(BASE)
    again = streaming.streaming_fact_sales(spark, raw_lines(spark, BASE), path, f"{scratch}/f")
    assert again.count() == 4


def test_stored_clean_lines_prune_by_month(spark, scratch):
    import datetime

    path = f"{scratch}/arrivals"
    arrivals(spark, DELIVERED).write.parquet(path)
    folder = streaming.clean_stream(spark, path, f"{scratch}/p")
    january = streaming.read_clean_store(spark, folder, [datetime.date(2024, 1, 1)])
    plan = january._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [" in scan and "sale_month" in scan.split("PartitionFilters: [")[1]
    assert sorted(r.invoice_no for r in january.collect()) == ["3", "5", "5"]
    earlier = streaming.read_clean_store(spark, folder, [datetime.date(2023, 1, 1)])
    assert sorted(r.invoice_no for r in earlier.collect()) == ["1", "C4"]
    # Six messages, five distinct lines: the repeated one is stored once.
    assert streaming.read_clean_store(spark, folder).count() == 5
