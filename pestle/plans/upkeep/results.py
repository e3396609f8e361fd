"""Publish reports for downstream consumers that do not use this library."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cached_property, partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.operators.confirmations import store_confirmation_log
from pestle.periods import local_month_start
from pestle.plans.orders.report import DASHBOARDS, REPORT_TABLES, publish_order_report
from pestle.plans.orders.report_rows import (
    ReportWindow,
    FirstOrderCandidates,
    store_first_order_candidates,
)
from pestle.plans.stock.shortages import (
    BOUNCE_REPORT_TABLES,
    BouncedOrders,
    publish_bounced_items,
    materialize_bounced_orders,
)
from pestle.settings import AS_OF
from pestle.sinks.catalogue import Catalogue
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import Target
from pestle.sources.extract import Extract
from pestle.storage import Scratch

RUN_TIMES = (AS_OF - timedelta(hours=2), AS_OF - timedelta(hours=1), AS_OF)
RESULT_SCHEMA = (
    "report string, target_no int, run_at timestamp_ntz, is_current boolean, row_count bigint, order_count bigint, "
    "first_confirmed timestamp_ntz, last_confirmed timestamp_ntz"
)


def published_results_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    keep_runs: int = 2,
) -> DataFrame:
    """Publish the order and bounce reports for each run time, and list the retained outputs in one catalogue file.

    ``catalogue.json`` in the job's folder records each output's ``location`` and ``file_format``, and marks
    the current ones. Each run is idempotent and reads only the log rows that had arrived by its run
    time. Runs older than the latest ``keep_runs`` are deleted if the same call created them;
    ``pestle superseded`` lists the rest.
    """
    extract = (
        Extract(spark, data_dir)
        .validate(*REPORT_TABLES)
        .validate(*BOUNCE_REPORT_TABLES)
    )
    catalogue = Catalogue(
        spark, Outputs(spark, output_dir, "published_results_catalogue").location
    )
    for _, daily_run_times in groupby(sorted(run_times), datetime.date):
        with Scratch(spark) as scratch:
            daily_cache = _DailyRunCache(extract, list(daily_run_times), scratch)
            for run_at in daily_cache.run_times:
                catalogue.add_run(
                    run_at,
                    partial(
                        _publish_reports,
                        extract.as_seen_at(run_at),
                        run_at,
                        daily_cache,
                    ),
                    keep_runs,
                )
    entries = F.from_json(
        F.lit(json.dumps(catalogue.entries())), f"array<struct<{RESULT_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries))


class _DailyRunCache:
    """Inputs shared by the runs of one UTC day, materialized on first use.

    The runs read identical tables except for the log, and treat the same buyers as new. The last run's
    log and the first run's windows cover every order that any of the runs reports.
    """

    def __init__(
        self, extract: Extract, run_times: Sequence[datetime], scratch: Scratch
    ):
        self.run_times = run_times
        self._extract = extract.as_seen_at(run_times[-1])
        self._scratch = scratch

    @cached_property
    def last_confirmation_log(self) -> DataFrame:
        return store_confirmation_log(self._extract.log, self._scratch)

    @cached_property
    def rivals(self) -> FirstOrderCandidates:
        start = local_month_start(self.run_times[0])
        window = ReportWindow(
            self._extract, start, self._scratch, self.last_confirmation_log
        )
        return store_first_order_candidates(window, self.run_times[0])

    @cached_property
    def bounced_orders(self) -> BouncedOrders:
        start = local_month_start(self.run_times[0], months_back=2)
        return materialize_bounced_orders(
            self._extract, start, self._scratch, self.last_confirmation_log
        )


def _publish_reports(
    extract: Extract, run_at: datetime, day: _DailyRunCache, folder: str
) -> list[dict]:
    dashboard_targets = [
        Outputs(extract.spark, folder, "order_report").table(name)
        for name in DASHBOARDS
    ]
    bounce_target = Outputs(extract.spark, folder, "bounced_items_report").csv()
    orders_start = local_month_start(run_at)
    bounces_start = local_month_start(run_at, months_back=2)
    with Scratch(extract.spark) as scratch:
        log = (
            day.last_confirmation_log
            if run_at == day.run_times[-1]
            else store_confirmation_log(extract.log, scratch)
        )
        orders = publish_order_report(
            extract,
            dashboard_targets,
            run_at,
            orders_start,
            confirmation_log=log,
            rivals=day.rivals,
        )
        bounced_items = publish_bounced_items(
            extract, [bounce_target], bounces_start, log, day.bounced_orders
        )
    return [
        *_build_catalogue_entries("order_report", orders, dashboard_targets),
        *_build_catalogue_entries(
            "bounced_items_report", bounced_items, [bounce_target]
        ),
    ]


def _build_catalogue_entries(
    report_name: str, report_df: DataFrame, targets: Sequence[Target]
) -> list[dict]:
    summary = report_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("confirmed_on").cast("string").alias("first_confirmed"),
        F.max("confirmed_on").cast("string").alias("last_confirmed"),
    ).first()
    return [
        {
            "report": report_name,
            "target_no": target_no,
            "location": target.current_folder(),
            "file_format": target.versions.file_format,
            **summary.asDict(),
        }
        for target_no, target in enumerate(targets, start=1)
    ]
