"""Inspect a job's execution, including auxiliary Spark jobs, through the Spark event log."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class SparkEvents(list):
    """Spark listener events captured during a ``with`` block."""

    def scans(self, table: str) -> list[dict[str, str]]:
        """Return the metadata, including filters, for every planned scan of the given extract table."""
        plans = [
            event["sparkPlanInfo"]
            for event in self
            if event["Event"].endswith("SQLExecutionStart")
        ]
        node_metadata = (
            node["metadata"] for plan in plans for node in _walk_plan(plan)
        )
        return [
            scan
            for scan in node_metadata
            if re.search(rf"/{table}\.parquet\]", scan.get("Location", ""))
        ]

    def shuffled_rows(self) -> int:
        """Return the total number of shuffle records written by all tasks."""
        task_metrics = [
            event["Task Metrics"] for event in self if "Task Metrics" in event
        ]
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[SparkEvents]:
    """Log Spark events to a file in ``folder``. The yielded list is populated when the ``with`` block exits."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    events = SparkEvents()
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / log_name).read_bytes().splitlines()))


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)
