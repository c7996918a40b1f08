"""Loads from CSV exports and from several sources at once.

The parsed CSV is frozen with a checkpoint so the accepted lines and the
quarantine come from one parse; the quarantine is written before any cleaning
so that no malformed line is ever dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.quality import QUALITY_METRICS, metrics_long, quality_metrics_wide
from tillpoint.plans.build import BuildResult, build_warehouse
from tillpoint.schemas import LINE_COLUMNS
from tillpoint.session import freeze, temporary_checkpoints
from tillpoint.sources.csv_export import ParsedCsv, parse_csv_lines, split_parsed
from tillpoint.sources.warehouse import replace_table


def parse_frozen(csv_lines: DataFrame) -> ParsedCsv:
    """Parse once and freeze, so both outputs see the same decision per line."""
    return split_parsed(freeze(parse_csv_lines(csv_lines)))


@dataclass
class LoadResult:
    build: BuildResult
    bad_lines: DataFrame

    def summary(self) -> DataFrame:
        bad = self.bad_lines.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit("bad_lines").alias("table_name"), "row_count"
        )
        return self.build.summary.unionByName(bad)


def csv_to_warehouse(csv_lines: DataFrame, path: str, fingerprint: str = "") -> LoadResult:
    """Parse CSV export lines, quarantine the malformed ones, rebuild the warehouse."""
    with temporary_checkpoints(csv_lines.sparkSession):
        parsed = parse_frozen(csv_lines)
        bad = replace_table(parsed.bad_lines, f"{path}/bad_lines")
        build = build_warehouse(parsed.lines.select(*LINE_COLUMNS), path, fingerprint)
    return LoadResult(build, bad)


def build_all_sources(
    lines: DataFrame,
    csv_lines: DataFrame,
    arrivals: DataFrame,
    path: str,
    fingerprint: str = "",
) -> LoadResult:
    """Rebuild from loaded lines, parsed CSV exports and every delivered batch at once.

    A line present in several sources, or delivered twice, is kept once by the
    de-duplication step of cleaning.
    """
    with temporary_checkpoints(lines.sparkSession):
        parsed = parse_frozen(csv_lines)
        bad = replace_table(parsed.bad_lines, f"{path}/bad_lines")
        union = (
            lines.select(*LINE_COLUMNS)
            .unionByName(parsed.lines.select(*LINE_COLUMNS))
            .unionByName(arrivals.select(*LINE_COLUMNS))
        )
        build = build_warehouse(union, path, fingerprint)
    return LoadResult(build, bad)


def csv_quality_report(csv_lines: DataFrame) -> DataFrame:
    """The ten raw quality counts of parsed CSV lines plus the quarantined line count."""
    parsed = parse_frozen(csv_lines)
    wide = quality_metrics_wide(parsed.lines.select(*LINE_COLUMNS)).crossJoin(
        parsed.bad_lines.agg(F.count(F.lit(1)).alias("bad_lines"))
    )
    return metrics_long(wide, QUALITY_METRICS + ["bad_lines"])
