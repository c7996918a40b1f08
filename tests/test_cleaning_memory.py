"""Cleaning deals lines out before it compares them, so that no task holds all lines of a file."""

import pytest

from tests.helpers import raw_lines
from tillpoint.operators import cleaning

LINE = ("1", "A", "APRON", 2, "2023-01-05 10:00", 3.0, 10, "Norway")
STEPS = {
    "clean_invoice_lines": cleaning.clean_invoice_lines,
    "clean_summary": lambda raw: cleaning.clean_summary(cleaning.clean_invoice_lines(raw)),
    "cleaning_audit": cleaning.cleaning_audit,
}


@pytest.mark.parametrize("name", ["clean_invoice_lines", "clean_summary", "cleaning_audit"])
def test_no_lines_are_grouped_before_they_are_dealt_out(spark, name):
    found = STEPS[name](raw_lines(spark, [LINE, LINE]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning") :]
    assert found.count() == (3 if name == "cleaning_audit" else 1)
