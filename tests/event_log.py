"""Capture query plans and shuffle metrics for a block of code from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

from pyspark.sql import SparkSession


class QueryPlanLog:
    """The final plan of every executed query, including those that write intermediate tables."""

    def __init__(self) -> None:
        self.plans: dict[int, dict] = {}
        self.shuffled_rows = 0
        self.metrics: Counter[int] = Counter()

    def scans(self, marker: str) -> list[list[str]]:
        """Return the ancestor operators of each file scan matching `marker`, nearest first."""

        def find_scans(node: dict, ancestors: list[str]) -> Iterator[list[str]]:
            if node["nodeName"].startswith("Scan") and marker in node["simpleString"]:
                yield ancestors
            if not node["nodeName"].startswith("Reused"):
                for child in node["children"]:
                    yield from find_scans(child, [node["nodeName"], *ancestors])

        return [path for plan in self.plans.values() for path in find_scans(plan, [])]

    def row_shuffles(self, marker: str) -> list[int]:
        """Count the shuffles before the first aggregation for each scan matching `marker`."""
        paths = (
            takewhile(lambda name: "Aggregate" not in name, p)
            for p in self.scans(marker)
        )
        return sorted(list(path).count("Exchange") for path in paths)

    def row_widths(self, min_rows: int) -> list[float]:
        """Return the uncompressed bytes per row of each shuffle with at least `min_rows` rows."""

        def find_widths(node: dict) -> Iterator[float]:
            if node["nodeName"] == "Exchange":
                metrics = {
                    m["name"]: self.metrics[m["accumulatorId"]] for m in node["metrics"]
                }
                if (n_rows := metrics["shuffle records written"]) >= min_rows:
                    yield metrics["data size"] / n_rows
            if not node["nodeName"].startswith("Reused"):
                for child in node["children"]:
                    yield from find_widths(child)

        return sorted(
            width for plan in self.plans.values() for width in find_widths(plan)
        )


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[QueryPlanLog]:
    """Create `folder` and log the session's events to it for the duration of the block."""
    folder.mkdir()
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    plan_log = QueryPlanLog()
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield plan_log
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "sparkPlanInfo" in event:
            plan_log.plans[event["executionId"]] = event["sparkPlanInfo"]
        if metrics := event.get("Task Metrics"):
            plan_log.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            for metric in event["Task Info"]["Accumulables"]:
                if metric.get("Name") in ("data size", "shuffle records written"):
                    plan_log.metrics[metric["ID"]] += int(metric["Update"])
