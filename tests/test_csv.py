"""CSV export parsing: exact round trip of typed lines, and the quarantine."""

import datetime as dt

from tests.helpers import rows
from tillpoint.operators.quality import quality_report
from tillpoint.plans.loads import csv_quality_report
from tillpoint.sources.csv_export import HEADER_NAMES, read_csv_files, read_invoice_csv

# Made-up invoice lines, including quotes, commas, outer spaces and Latin-1 text.
TYPED = [
    ("536365", "85123A", "WHITE HANGING HEART", 6, dt.datetime(2010, 12, 1, 8, 26), 2.55, 17850, "United Kingdom"),
    ("536366", "22633", 'HAND WARMER "UNION", JACK', 6, dt.datetime(2010, 12, 1, 8, 28), 1.85, None, "France"),
    ("C536379", "D", " Discount ", -1, dt.datetime(2010, 12, 1, 9, 41), 27.5, 14527, " Öland "),
    ("536370", "POST", None, 3, dt.datetime(2011, 1, 9, 23, 59), None, 12583, None),
    ("A563185", "B", "Adjust bad debt", 1, dt.datetime(2011, 8, 12, 14, 50), -11062.06, None, "Unspecified"),
    ("536371", "22086", "CAFÉ ÅNGSTRÖM", 80, dt.datetime(2011, 12, 9, 12, 50), 0.85, 13748, "Sweden"),
]


def _field(v):
    if v is None:
        return ""
    s = str(v)
    if any(ch in s for ch in ',"') or s != s.strip():
        return '"' + s.replace('"', '""') + '"'
    return s


def _format(r):
    inv, code, desc, qty, when, price, cust, country = r
    date = f"{when.month}/{when.day}/{when.year} {when.hour}:{when.minute:02d}"
    price_s = "" if price is None else (f"{price:.6f}".rstrip("0").rstrip(".") or "0")
    if price_s.startswith("0."):
        price_s = price_s[1:]
    cust_s = "" if cust is None else f"{cust}.0"
    return ",".join([_field(inv), _field(code), _field(desc), str(qty), date, price_s, cust_s, _field(country)])


def _lines(spark, texts, name="export_1.csv"):
    data = [(i + 1, name, i + 1, t) for i, t in enumerate([",".join(HEADER_NAMES)] + texts)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no bigint, text string")


def test_round_trip_is_exact(spark):
    texts = [_format(r) + ("\r" if i % 2 else "") for i, r in enumerate(TYPED)]
    parsed = read_invoice_csv(_lines(spark, texts))
    got = sorted(
        rows(parsed.lines, "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country")
    )
    assert [g[1:] for g in got] == TYPED
    assert parsed.bad_lines.count() == 0


def test_malformed_lines_are_quarantined_once(spark):
    good = _format(TYPED[0])
    bad = [
        "536365,85123A,WHITE,6,12/1/2010 8:26,2.55,17850.0",  # seven fields
        good + ",extra",  # nine fields
        good.replace(",6,", ",12x,"),  # quantity with a unit
        good.replace(",2.55,", ",GBP 2.5,"),  # currency in the price
        good.replace("12/1/2010 8:26", "2010-12-01 08:26"),  # ISO date
        good.replace(",17850.0,", ",17850.5,"),  # fractional customer
        ",".join(HEADER_NAMES),  # repeated header
        good.replace(",6,", ",NA,"),  # missing quantity
    ]
    texts = [good] + bad + ["536365,X,NA,1,1/2/2011 10:00,N/A,NA,NULL"]
    parsed = read_invoice_csv(_lines(spark, texts))
    assert parsed.lines.count() == 2
    nulls = parsed.lines.where("stock_code = 'X'").first()
    assert (nulls.description, nulls.unit_price, nulls.customer_id, nulls.country) == (None, None, None, None)
    bad_rows = sorted(rows(parsed.bad_lines, "line_no", "text"))
    assert [t for _, t in bad_rows] == bad
    assert {n for n, _ in bad_rows} | {r.line_no for r in parsed.lines.collect()} == set(range(2, len(texts) + 2))


def test_fields_are_taken_by_header_name(spark):
    header = "Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"
    data = [(1, "f.csv", 1, header), (2, "f.csv", 2, "Norway,1,A,MUG,2,1/2/2011 10:00,1.5,7.0")]
    df = spark.createDataFrame(data, "line_id bigint, file_name string, line_no bigint, text string")
    r = read_invoice_csv(df).lines.first()
    assert (r.country, r.invoice_no, r.quantity, r.customer_id) == ("Norway", "1", 2, 7)


def test_csv_quality_report_adds_bad_lines(spark):
    texts = [_format(r) for r in TYPED] + ["broken"]
    report = dict(rows(csv_quality_report(_lines(spark, texts)), "metric", "value"))
    assert report["rows"] == len(TYPED)
    assert report["bad_lines"] == 1
    parsed = read_invoice_csv(_lines(spark, texts)).lines.drop("file_name", "line_no")
    assert dict(rows(quality_report(parsed), "metric", "value"))["missing_customer"] == report["missing_customer"]


def test_quoted_and_reordered_header(spark):
    names = list(reversed(HEADER_NAMES))
    header = ",".join(f'"{n}"' for n in names)
    fields = dict(zip(HEADER_NAMES, _format(TYPED[0]).split(","), strict=True))
    texts = [(1, "a.csv", 1, header), (2, "a.csv", 2, ",".join(fields[n] for n in names))]
    parsed = read_invoice_csv(spark.createDataFrame(texts, "line_id bigint, file_name string, line_no bigint, text string"))
    assert parsed.bad_lines.count() == 0
    assert parsed.lines.first()["invoice_no"] == "536365"


def test_large_files_are_read_in_splits_with_gapless_line_numbers(spark, scratch):
    texts = {f"{name}.csv": [f"{name} café line {i}" + "\r" * (i % 2) for i in range(1, n)] for name, n in (("a", 400), ("b", 3))}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="latin-1", newline="") as f:
            f.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.text for r in read_csv_files(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i): t for name, lines in texts.items() for i, t in enumerate(lines, 1)}


def test_headers_go_to_the_text(spark):
    lines = spark.range(5000).selectExpr("id AS line_id", "concat('f', id % 3) AS file_name", "id + 1 AS line_no", "concat(id, repeat('x', 3000)) AS text")
    plan = read_invoice_csv(lines).lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
