"""Dashboard and history jobs over the deduplicated metric history."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import audit, carriers as carrier_ops, dashboard
from fleetpulse.plans import inputs
from fleetpulse.plans.inputs import DASHBOARD_AS_OF
from fleetpulse.schemas import LEVEL_ROUTE

# Carriers of the bundled route-level look-back report.
LOOKBACK_CARRIERS = (4, 7, 99)


def fleet_kpis(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
               carrier_ids=()) -> DataFrame:
    """Fleet headline figures from each carrier's latest row in the look-back."""
    return dashboard.fleet_kpis(inputs.history(spark, tables_dir), as_of, hours, carrier_ids)


def carrier_board(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                  carrier_ids=()) -> DataFrame:
    """Latest status per carrier, largest fleets first."""
    return dashboard.carrier_board(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                   as_of, hours, carrier_ids)


def route_board(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                carrier_ids=()) -> DataFrame:
    """Latest row per route with its carrier's short label."""
    return dashboard.route_board(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                 as_of, hours, carrier_ids)


def fleet_composition(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                      carrier_ids=()) -> DataFrame:
    """Moving and not-moving vehicles per carrier, smallest fleets first."""
    return dashboard.fleet_composition(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                       as_of, hours, carrier_ids)


def top_routes_by_fleet(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                        carrier_ids=(), k: int = 15) -> DataFrame:
    """The 15 routes with the most vehicles on their latest row."""
    return dashboard.top_routes_by_fleet(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                         as_of, hours, carrier_ids, k)


def top_routes_by_activity(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                           carrier_ids=(), k: int = 15, min_fleet: int = 5) -> DataFrame:
    """The 15 most active routes among rows of at least five vehicles."""
    return dashboard.top_routes_by_activity(inputs.history(spark, tables_dir),
                                            inputs.carriers(spark, tables_dir), as_of, hours, carrier_ids,
                                            k, min_fleet)


def hourly_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean moving share by carrier and hour of day over the whole history."""
    return dashboard.hourly_heatmap(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir))


def hourly_heatmap_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heatmap as one row per carrier and one column per observed hour."""
    return dashboard.hourly_heatmap_wide(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir))


def activity_series(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                    carrier_ids=()) -> DataFrame:
    """Per-carrier series of moving vehicles and share over the look-back."""
    return dashboard.activity_series(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                     as_of, hours, carrier_ids)


def mean_moving(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24) -> DataFrame:
    """Mean moving vehicles per carrier over the last 24 hours."""
    return dashboard.mean_moving(inputs.history(spark, tables_dir), as_of, hours)


def data_staleness(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF) -> DataFrame:
    """Age in whole minutes of the newest metric snapshot."""
    return dashboard.data_staleness(inputs.history(spark, tables_dir), as_of)


def available_carriers(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF,
                       hours: float = 24) -> DataFrame:
    """Carriers offered by the dashboard's selector."""
    return dashboard.available_carriers(inputs.history(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                        as_of, hours)


def lookback_metrics(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                     carrier_ids=LOOKBACK_CARRIERS, level: str = LEVEL_ROUTE) -> DataFrame:
    """Metric rows under the dashboard's shared filter."""
    return dashboard.lookback_metrics(inputs.history(spark, tables_dir), as_of, hours, carrier_ids, level)


def carrier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier dimension with its three display labels."""
    return carrier_ops.carrier_labels(inputs.carriers(spark, tables_dir), inputs.history(spark, tables_dir))


def shared_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes reported by more than one carrier."""
    return audit.shared_routes(inputs.history(spark, tables_dir))


def metric_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-carrier pairs whose metric rows contradict each other."""
    return audit.metric_consistency(inputs.history(spark, tables_dir))


def daily_carrier_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-carrier summary of the metric history."""
    return audit.daily_carrier_activity(inputs.history(spark, tables_dir))


def route_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean moving share and fleet by route and hour of day."""
    return audit.route_hourly_profile(inputs.history(spark, tables_dir))
