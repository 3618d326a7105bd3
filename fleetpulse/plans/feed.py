"""Jobs over the landed feed: parsing, quarantine, audits and roll-ups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.labels import label_id_name
from fleetpulse.operators import audit, rollup
from fleetpulse.operators.parsing import rejections_from_classified
from fleetpulse.plans import inputs
from fleetpulse.sources.stores import work_dir


def parse_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations of every landed envelope."""
    return inputs.observations(spark, tables_dir)


def rejected_positions(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Position strings that parsing drops, with the first rule broken.

    The rows are written to a quarantine table (``quarantine_path``, or a new
    folder under the checkpoint folder) and returned from it.
    """
    rejected = rejections_from_classified(inputs.classified(spark, tables_dir))
    path = quarantine_path or work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def envelope_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation row per landed envelope."""
    return audit.envelope_audit(inputs.envelopes(spark, tables_dir), inputs.classified(spark, tables_dir))


def snapshot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier and carrier-route roll-ups of every delivered snapshot."""
    return inputs.feed_metrics(spark, tables_dir)


def snapshot_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier rows of the current snapshot, largest fleets first."""
    return audit.snapshot_board(inputs.observations(spark, tables_dir))


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps longer than the capture interval between consecutive snapshots.

    The distinct snapshots are stored first: the scan reads its input twice, and
    they are few beside the feed.
    """
    path = work_dir(spark, "snapshots")
    inputs.observations(spark, tables_dir).select("snapshot_ts").distinct().write.parquet(path)
    return audit.capture_gaps(spark.read.parquet(path))


def late_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that landed after a later-captured one."""
    return audit.late_envelopes(inputs.envelopes(spark, tables_dir))


def approx_daily_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per carrier and capture day."""
    return audit.approx_daily_vehicles(inputs.observations(spark, tables_dir))


def speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of maximum speed per carrier."""
    return audit.speed_quantiles(inputs.observations(spark, tables_dir))


def fleet_status_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's latest snapshot in the feed: vehicles on the road and moving share."""
    latest = rollup.latest_per_carrier(rollup.dedup_metrics(inputs.feed_metrics(spark, tables_dir)))
    named = latest.join(inputs.carriers(spark, tables_dir), "carrier_id", "left")
    return named.select(
        "carrier_id", label_id_name(F.col("carrier_id"), F.col("name")).alias("label"),
        "total", "moving", "not_moving", "pct_moving", "snapshot_ts",
    ).orderBy(F.desc("total"), "carrier_id")

