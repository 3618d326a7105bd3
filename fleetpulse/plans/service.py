"""Jobs on the service delivered: tracks, trips, spacing, profiles and the published status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.labels import label_id_name
from fleetpulse.operators import activity, dashboard, rollup, service, spans, streets, tracks
from fleetpulse.operators.parsing import classify_positions
from fleetpulse.plans import ingest, inputs
from fleetpulse.plans.landing import arrival_batches
from fleetpulse.sources.accounts import ServiceAccount
from fleetpulse.sources.stores import work_dir


def carrier_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak speed per carrier and hour of day."""
    return service.carrier_speed_profile(inputs.detail(spark, tables_dir))


def route_direction_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving share per route and direction."""
    return service.route_direction_split(inputs.detail(spark, tables_dir))


def route_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between vehicles that follow each other, per snapshot."""
    return tracks.route_spacing(inputs.detail(spark, tables_dir))


def vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's GPS track from all transmissions."""
    return tracks.vehicle_tracks(inputs.classified(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's trips with times, distance and top speed."""
    return tracks.vehicle_trips(vehicle_tracks(spark, tables_dir))


def daily_service(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Service delivered per day, carrier and route, stored by day and mended when captures land late."""
    account = ServiceAccount(spark, store_path or work_dir(spark, "service-account"))
    for batch in arrival_batches(inputs.envelopes(spark, tables_dir)):
        account.add(tracks.reported_points(classify_positions(batch)))
    return account.read()


def route_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with their points off the streets where other vehicles of the route drive."""
    return streets.route_deviations(vehicle_tracks(spark, tables_dir))


def street_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per map square and hour of day, beside the square's own mean."""
    return streets.street_speeds(vehicle_tracks(spark, tables_dir))


def find_depots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals and depots: places where several vehicles mostly stand."""
    return streets.find_depots(vehicle_tracks(spark, tables_dir))


def forecast_fleet(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Expected vehicles per carrier and hour of the newest day, beside the usual and the actual."""
    return service.forecast_fleet(ingest.upsert_metrics(spark, tables_dir, store_path))


def vehicles_by_span(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Different vehicles per carrier over every span of days, answered from stored summaries."""
    path = store_path or work_dir(spark, "vehicle-summaries")
    spans.store_summaries(spans.summarise_vehicles(inputs.observations(spark, tables_dir)), path, "backlog")
    return spans.vehicles_by_span(spans.read_summaries(spark, path))


def carrier_vs_usual(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Each carrier's latest fleet and moving share against its usual at that hour."""
    return service.carrier_vs_usual(ingest.upsert_metrics(spark, tables_dir, store_path))


def publish_fleet_status(spark: SparkSession, tables_dir: str, as_of=inputs.MAP_AS_OF, hours: float = 24,
                         work: str | None = None) -> DataFrame:
    """Stores detail, metrics and carrier names, then answers from what is stored.

    Returns each carrier's latest metric row in the look-back with its inferred
    name and its vehicles in the detail table's trailing hour.
    """
    root = work or work_dir(spark, "status")
    detail, metrics, names = ingest.store_outputs(spark, tables_dir, root)
    recent = detail.recent(activity.WINDOW_HOURS)
    latest = rollup.latest_per_carrier(dashboard.lookback(metrics.read(), as_of, hours))
    status = latest.join(names, "carrier_id", "left").join(activity.window_activity(recent), "carrier_id", "left")
    return status.select(
        "carrier_id", label_id_name(F.col("carrier_id"), F.col("name")).alias("label"), "snapshot_ts", "total", "moving",
        "not_moving", "pct_moving", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("vehicles", "active_vehicles")])
