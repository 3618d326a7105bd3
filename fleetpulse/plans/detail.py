"""Jobs over the detail table (the landed feed after 168-hour retention)."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import activity, audit, carriers as carrier_ops, dashboard
from fleetpulse.plans import inputs


def vehicle_activity(spark: SparkSession, tables_dir: str, hours: float = 1) -> DataFrame:
    """Per carrier and plate in the trailing hour: ever moved, observation count."""
    return activity.vehicle_activity(inputs.recent_detail(spark, tables_dir, hours), hours)


def window_activity(spark: SparkSession, tables_dir: str, hours: float = 1) -> DataFrame:
    """Per carrier in the trailing hour: distinct vehicles and those that moved."""
    return activity.window_activity(inputs.recent_detail(spark, tables_dir, hours), hours)


def rolling_activity(spark: SparkSession, tables_dir: str, hours: float = 1) -> DataFrame:
    """Trailing-hour activity anchored at every snapshot of the detail table."""
    return activity.rolling_activity(inputs.detail(spark, tables_dir), hours)


def carrier_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct carrier-route pairs with their first appearance and rows."""
    return carrier_ops.carrier_routes(inputs.detail(spark, tables_dir))


def feed_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numbers of distinct carriers and routes."""
    return carrier_ops.feed_cardinality(inputs.detail(spark, tables_dir))


def multi_carrier_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates reported under more than one carrier."""
    return audit.multi_carrier_vehicles(inputs.detail(spark, tables_dir))


def vehicle_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent observation of every plate."""
    return audit.vehicle_last_position(inputs.detail(spark, tables_dir))


def position_map(spark: SparkSession, tables_dir: str, as_of=inputs.MAP_AS_OF, minutes: float = 15,
                 n: int = 1000, seed: int = 0) -> DataFrame:
    """Map points of the vehicles seen in the last 15 minutes, at most 1,000."""
    return dashboard.position_map(inputs.detail(spark, tables_dir), inputs.carriers(spark, tables_dir),
                                  as_of, minutes, n, seed)
