"""Service profiles: speed by hour, moving share by direction, today against the usual."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import pct_one_decimal
from fleetpulse.functions.times import micros_between
from fleetpulse.operators.rollup import filter_level, latest_per_carrier
from fleetpulse.schemas import LEVEL_CARRIER, STATE_MOVING

FORECAST_HALF_LIFE_DAYS = 7


def carrier_speed_profile(detail: DataFrame) -> DataFrame:
    """Mean and peak current speed per carrier and hour of day, standing vehicles included."""
    return detail.groupBy("carrier_id", F.hour("snapshot_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("speed_current").alias("speed_mean"),
        F.max("speed_current").alias("speed_peak"))


def route_direction_split(detail: DataFrame) -> DataFrame:
    """Observations and moving share per route and direction, all carriers together."""
    counts = detail.groupBy("route", "direction").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("state") == STATE_MOVING).alias("moving"))
    return counts.withColumn("pct_moving", pct_one_decimal(F.col("moving"), F.col("records")))


def carrier_vs_usual(metrics: DataFrame) -> DataFrame:
    """Each carrier's latest row against all its earlier rows at the same hour of day.

    ``total_below`` and ``pct_below`` are the shares of those rows that were
    strictly lower; they and the means are null for a carrier without any.
    """
    latest = latest_per_carrier(metrics).select("carrier_id", "snapshot_ts", "total", "pct_moving")
    earlier = filter_level(metrics, LEVEL_CARRIER).select(
        "carrier_id", F.col("snapshot_ts").alias("then"), F.col("total").alias("total_then"),
        F.col("pct_moving").alias("pct_then"))
    # One latest row per carrier; its own row always matches, so no carrier is lost.
    pairs = earlier.join(latest, "carrier_id").where(F.hour("then") == F.hour("snapshot_ts"))
    is_past = F.col("then") < F.col("snapshot_ts")

    def past(value):
        return F.when(is_past, value)

    return pairs.groupBy("carrier_id", "snapshot_ts", "total", "pct_moving").agg(
        F.count_if(is_past).alias("samples"),
        F.avg(past(F.col("total_then"))).alias("total_usual"), F.avg(past(F.col("pct_then"))).alias("pct_usual"),
        F.avg(past((F.col("total_then") < F.col("total")).cast("double"))).alias("total_below"),
        F.avg(past((F.col("pct_then") < F.col("pct_moving")).cast("double"))).alias("pct_below"))


def daily_service(trips: DataFrame) -> DataFrame:
    """Trips, vehicles, kilometres and hours per day, carrier and route.

    A trip belongs to the day it starts on. ``speed_kmh`` is null without any hours.
    """
    by_vehicle = trips.groupBy(F.to_date("start_ts").alias("day"), "carrier_id", "route", "vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("km").alias("km"),
        F.sum(micros_between(F.col("start_ts"), F.col("end_ts"))).alias("micros"))
    return by_vehicle.groupBy("day", "carrier_id", "route").agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("vehicles"), F.sum("km").alias("km"),
        (F.sum("micros") / F.lit(3_600_000_000.0)).alias("hours"),
    ).withColumn("speed_kmh", F.try_divide("km", "hours"))


def forecast_fleet(metrics: DataFrame, half_life_days: float = FORECAST_HALF_LIFE_DAYS) -> DataFrame:
    """Expected vehicles per carrier and hour of the newest day, from earlier days alone.

    The forecast is the carrier's usual fleet at that hour, scaled by how far its
    recent snapshots lie above or below the usual; a snapshot's weight halves every
    ``half_life_days``. An hour without earlier rows gets the recent mean of all hours.
    """
    rows = filter_level(metrics, LEVEL_CARRIER).select(
        "carrier_id", F.to_date("snapshot_ts").alias("date"), F.hour("snapshot_ts").alias("hour"), "total")
    by_date = rows.groupBy("carrier_id", "date", "hour").agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("n"))
    newest = by_date.agg(F.max("date").alias("day"))  # one row
    days = by_date.join(F.broadcast(newest))
    mean = F.sum("total") / F.sum("n")
    earlier = days.where("date < day")
    usual = earlier.groupBy("carrier_id", "hour").agg(mean.alias("usual"))
    actual = days.where("date = day").groupBy("carrier_id", "hour").agg(mean.alias("actual"))
    # Ages count from the carrier's own newest day, so that weights of a long absence don't vanish.
    last = earlier.groupBy("carrier_id", "day").agg(F.max("date").alias("last"))
    weight = F.pow(F.lit(0.5), F.date_diff("last", "date") / F.lit(float(half_life_days)))
    level = earlier.join(usual, ["carrier_id", "hour"]).join(last.drop("day"), "carrier_id").groupBy("carrier_id").agg(
        F.sum(weight * F.col("total")).alias("seen"), F.sum(weight * F.col("n") * F.col("usual")).alias("expected"),
        F.sum(weight * F.col("n")).alias("weights"))
    hours = last.drop("last").withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    scaled = F.col("usual") * F.coalesce(F.try_divide("seen", "expected"), F.lit(1.0))
    return hours.join(level, "carrier_id").join(usual, ["carrier_id", "hour"], "left").join(actual, ["carrier_id", "hour"], "left") \
        .select("carrier_id", "hour", "day", F.coalesce(scaled, F.col("seen") / F.col("weights")).alias("forecast"), "usual", "actual")
