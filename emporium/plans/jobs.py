"""End-to-end jobs: full build, rebuild from staging, validation.

Each step writes its tables before the next starts, so an error stops the job
at that step with everything before it stored.  A rerun of :func:`full_build`
into the same warehouse resumes safely: staging loads never truncate (stored
keys win, new keys are appended) and dimensions and facts are replaced whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import quality, reports
from emporium.plans.dimensions import DEFAULT_CALENDAR
from emporium.plans.warehouse import Warehouse, run_concurrently


@dataclass
class BuildResult:
    """What a build leaves behind: the warehouse, its validation report and the samples."""

    warehouse: Warehouse
    report: DataFrame
    samples: dict[str, DataFrame] = field(default_factory=dict)


def samples(wh: Warehouse) -> dict[str, DataFrame]:
    """The four report samples shown after a build."""
    return {
        "sample_monthly_revenue": reports.sample_monthly_revenue(wh.view("vw_monthly_revenue")),
        "sample_delivery_performance": reports.sample_delivery_performance(wh.view("vw_delivery_performance")),
        "sample_top_sellers": reports.sample_top_sellers(wh.view("vw_seller_performance")),
        "sample_top_categories": reports.sample_top_categories(wh.view("vw_product_category_performance")),
    }


def validate(wh: Warehouse) -> BuildResult:
    """Quality report over an existing warehouse; writes nothing to it and never fails on counts."""
    return BuildResult(wh, quality.validation_report(wh), samples(wh))


def rebuild_from_staging(wh: Warehouse) -> DataFrame:
    """Rebuild the star schema and views from stored staging only; returns warehouse row counts."""
    wh.rebuild_model()
    return quality.warehouse_row_counts(wh)


def full_build(spark: SparkSession, raw_dir: str | None = None, warehouse: Warehouse | None = None,
               calendar: tuple[dt.date, dt.date] = DEFAULT_CALENDAR, fmt: str = "parquet",
               export_paths: dict[str, object] | None = None) -> BuildResult:
    """Exports -> staging -> cleaning -> dimensions -> facts -> views -> validation.

    Without ``warehouse`` a new, empty one is created in the shared folder.
    """
    wh = warehouse or Warehouse.fresh(spark, raw_dir, calendar=calendar, fmt=fmt, export_paths=export_paths)
    wh.load_all_staging()
    wh.rebuild_model()
    result = validate(wh)
    # The report (27 rows) and the samples (five rows each) are computed side by
    # side; the report is kept as the small local table it is.
    frames = [result.report, *result.samples.values()]
    collected = run_concurrently([frame.collect for frame in frames])
    report = spark.createDataFrame(collected[0], result.report.schema)
    samples_ = {name: spark.createDataFrame(rows, frame.schema)
                for (name, frame), rows in zip(result.samples.items(), collected[1:])}
    return BuildResult(wh, report, samples_)
