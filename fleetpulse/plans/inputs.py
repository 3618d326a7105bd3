"""Shared inputs of the jobs: parsed feed, detail table, clean history."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.parsing import classify_positions, parse_positions
from fleetpulse.operators.rollup import dedup_metrics, snapshot_metrics
from fleetpulse.plans.landing import detail_store
from fleetpulse.sources.tables import (
    read_carrier_names, read_envelopes, read_metric_history, read_route_catalog,
)

# Clock of the bundled review reports. A live dashboard passes its own as_of.
DASHBOARD_AS_OF = "2025-03-04 06:00:00"
# End of the feed capture span, the clock of the map report.
MAP_AS_OF = "2025-03-11 00:00:00"


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, tables_dir)


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_positions(read_envelopes(spark, tables_dir))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted observation of the landed feed."""
    return parse_positions(read_envelopes(spark, tables_dir))


def detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table after landing the whole feed with 168-hour retention."""
    return detail_store(spark, tables_dir).read()


def recent_detail(spark: SparkSession, tables_dir: str, hours: float) -> DataFrame:
    """The detail table's last hours, read from those hours' partitions alone."""
    return detail_store(spark, tables_dir).recent(hours)


def feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot metrics of every delivered envelope."""
    return snapshot_metrics(observations(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metric history, one row per metric key (last write wins)."""
    return dedup_metrics(read_metric_history(spark, tables_dir))


def carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_carrier_names(spark, tables_dir)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_route_catalog(spark, tables_dir)
