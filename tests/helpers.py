"""Small builders for test input rows."""

import datetime as dt

from tillpoint.schemas import ARRIVAL_SCHEMA, RAW_LINE_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def raw_lines(spark, rows):
    """rows: (invoice_no, stock_code, description, quantity, 'yyyy-mm-dd HH:MM', price, customer, country)."""
    out = [(a, b, c, d, ts(e) if e else None, f, g, h) for a, b, c, d, e, f, g, h in rows]
    return spark.createDataFrame(out, RAW_LINE_SCHEMA)


def arrivals(spark, rows):
    """rows: (event_id, batch_no, raw line tuple as for raw_lines)."""
    out = [
        (e, b, ts("2024-01-01 00:00"), r[0], r[1], r[2], r[3], ts(r[4]), r[5], r[6], r[7]) for e, b, r in rows
    ]
    return spark.createDataFrame(out, ARRIVAL_SCHEMA)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
