"""Parsing CSV export files into typed invoice lines, with a quarantine.

Input is one row per text line (file_name, line_no, text); ``read_csv_files``
produces that shape from files on storage, decoding ISO-8859-1. Each file's
first line is its header, and fields are picked by header name. A line is
accepted only when it has exactly eight fields, quantity and invoice date are
present, and every present numeric or date field parses; every other data line
goes to the quarantine, so each line lands in exactly one of the two outputs.

Everything runs as built-in column expressions: the header of each file is a
one-row-per-file table joined to its lines, ``from_csv`` splits the quoted
fields, and regular expressions plus ``try_*`` functions validate the values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.schemas import LINE_COLUMNS

# Header names of the export, in the order of the eight line columns.
HEADER_NAMES = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Field values that stand for a missing value (besides the empty field).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"]

# Headers of all files together are broadcast up to this size.
HEADER_CHARS = 50_000_000

_QUOTED = r'"[^"]*(?:""[^"]*)*"'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_ZERO_FRACTION = r"^[+-]?[0-9]+(\.0*)?$"
_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


@dataclass
class ParsedCsv:
    lines: DataFrame  # file_name, line_no and the eight typed line columns
    bad_lines: DataFrame  # file_name, line_no, text


def _nullify(c: Column) -> Column:
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


def _body(text: Column) -> Column:
    """Line text without a trailing carriage return."""
    return F.regexp_replace(text, r"\r$", "")


def _typed(df: DataFrame) -> DataFrame:
    """Typed values and a validity flag from the raw field strings."""
    qty, date, price, cust = (F.col(f"_f{i}") for i in (3, 4, 5, 6))
    parts = [F.regexp_extract(date, _DATE, i).cast("int") for i in range(1, 6)]
    ts = F.when(
        date.rlike(_DATE),
        F.try_make_timestamp_ntz(parts[2], parts[0], parts[1], parts[3], parts[4], F.lit(0)),
    )
    cust_num = F.when(cust.rlike(_ZERO_FRACTION), F.regexp_extract(cust, r"^([+-]?[0-9]+)", 1))
    typed = df.withColumns(
        {
            "invoice_no": F.col("_f0"),
            "stock_code": F.col("_f1"),
            "description": F.col("_f2"),
            "quantity": F.when(qty.rlike(_INTEGER), qty.try_cast("bigint")),
            "invoice_date": ts,
            "unit_price": F.when(price.rlike(_DECIMAL), price.try_cast("double")),
            "customer_id": cust_num.try_cast("bigint"),
            "country": F.col("_f7"),
        }
    )
    ok = (
        (F.col("_fields") == 8)
        & F.col("quantity").isNotNull()
        & F.col("invoice_date").isNotNull()
        & (price.isNull() | F.col("unit_price").isNotNull())
        & (cust.isNull() | F.col("customer_id").isNotNull())
    )
    return typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """All data lines with typed columns and ``_ok`` telling whether the line parsed."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(_body(F.col("text")), ","), lambda name: F.btrim(name, F.lit('"'))).alias("_names"),
    )
    data = lines.where(F.col("line_no") > 1)
    # One header row per file. Small ones go to the text, which then isn't shuffled.
    size = lines.where(F.col("line_no") == 1).agg(F.sum(F.length("file_name") + F.length("text"))).first()[0]
    if (size or 0) <= HEADER_CHARS:
        headers = F.broadcast(headers)
    joined = data.join(headers, "file_name", "left")
    body = _body(F.col("text"))
    schema = ", ".join(f"c{i} string" for i in range(8))
    # Parsing sits behind a generator (inline of a one-element array) so that
    # the optimizer evaluates it once per line instead of inlining the parser
    # into every expression that reads a field.
    fields = joined.select(
        "file_name",
        "line_no",
        "text",
        "_names",
        F.size(F.split(F.regexp_replace(body, _QUOTED, ""), ",", -1)).alias("_fields"),
        F.inline(F.array(F.from_csv(body, schema, _CSV_OPTIONS))),
    )
    positional = F.array(*[F.col(f"c{i}") for i in range(8)])
    picked = fields.select(
        "file_name",
        "line_no",
        "text",
        "_fields",
        F.inline(
            F.array(
                F.struct(
                    *[
                        _nullify(
                            F.get(positional, F.array_position("_names", name).cast("int") - 1)
                        ).alias(f"_f{i}")
                        for i, name in enumerate(HEADER_NAMES)
                    ]
                )
            )
        ),
    )
    return _typed(picked)


def split_parsed(parsed: DataFrame) -> ParsedCsv:
    good = parsed.where(F.col("_ok")).select("file_name", "line_no", *LINE_COLUMNS)
    bad = parsed.where(~F.col("_ok")).select("file_name", "line_no", "text")
    return ParsedCsv(good, bad)


def read_invoice_csv(lines: DataFrame) -> ParsedCsv:
    """Typed invoice lines and quarantined lines from CSV text lines."""
    return split_parsed(parse_csv_lines(lines))


def read_csv_files(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """CSV files on storage as (file_name, line_no, text) rows, decoded from ``encoding``.

    Files are read in splits of any number. A line's number is its place in
    its split after the lines of the splits before.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.decode(F.col("value").cast("binary"), encoding).alias("text"),
    )
    # One row per split; those of one file are few.
    splits = rows.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_start", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    numbered = rows.join(offsets, ["file_name", "_start"])
    return numbered.select("file_name", (F.col("_id") + F.col("_offset")).cast("bigint").alias("line_no"), "text")


def read_transactions_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> ParsedCsv:
    """Read headed CSV export files from storage into typed lines plus quarantine."""
    return read_invoice_csv(read_csv_files(spark, path, encoding))
