"""The stored account of the service delivered, kept right when captures land late.

Three tables lie side by side: the GPS points by date, the trips cut from them by
the day they start on, and the account by day. A batch of captures may join, split
or change trips of days already written. Each batch therefore cuts again the trips
that its points can touch, those of the same vehicle within one pause, and
rewrites only the days on which such trips start or started.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import hours_ago, naive_literal
from fleetpulse.operators.service import daily_service
from fleetpulse.operators.tracks import MAX_PAUSE_HOURS, last_reports, vehicle_trips
from fleetpulse.sources.stores import saved
from fleetpulse.sources.tables import read_parquet

_SERVICE = "carrier_id bigint, route string, direction string"
POINTS = f"vehicle_id string, gps_ts timestamp_ntz, {_SERVICE}, lat double, lon double, speed double, " \
    "ingest_key string, pos int, block int, day date"
TRIPS = f"vehicle_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, {_SERVICE}, points bigint, km double, " \
    "speed_peak double, day date"
ACCOUNT = "carrier_id bigint, route string, trips bigint, vehicles bigint, km double, hours double, speed_kmh double, day date"


class _DayTable:
    """A Parquet table partitioned by day, of which whole days are replaced."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.schema)

    def read_days(self, days: list[date]) -> DataFrame:
        return self.read().where(F.col("day").isin(days))

    def replace(self, days: list[date], rows: DataFrame) -> None:
        """Puts ``rows`` in the place of all rows of these days; a day without any ends empty."""
        columns = self.read().columns
        rows = saved(rows.select(*columns), "days")
        rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(self.path)
        for day in sorted(set(days) - set(_days(rows.select("day")))):
            self.spark.createDataFrame([], self.schema).drop("day").write.mode("overwrite").parquet(f"{self.path}/day={day}")


def _days(days: DataFrame) -> list[date]:
    """The different days of a batch, a short list."""
    return [r[0] for r in days.distinct().collect()]


class ServiceAccount:
    """Trips, vehicles, kilometres and hours per day, carrier and route, extended batch by batch.

    Landing a feed in any number of batches, or a batch twice, ends in the same
    account. A run that was interrupted is mended by landing its batch again.
    """

    def __init__(self, spark: SparkSession, path: str, max_pause_hours: float = MAX_PAUSE_HOURS):
        self.points = _DayTable(spark, f"{path}/points", POINTS)
        self.trips = _DayTable(spark, f"{path}/trips", TRIPS)
        self.account = _DayTable(spark, f"{path}/account", ACCOUNT)
        self.pause = max_pause_hours

    def read(self) -> DataFrame:
        """The whole account: day, carrier_id, route, trips, vehicles, km, hours, speed_kmh."""
        account = self.account.read()
        return account.select("day", *account.drop("day").columns)

    def add(self, reports: DataFrame) -> None:
        """Lands a batch of reported points (``tracks.reported_points``)."""
        new = saved(last_reports(reports).withColumn("day", F.to_date("gps_ts")), "points")
        days = _days(new.select("day"))
        if not days:
            return
        spans = new.groupBy("vehicle_id").agg(F.min("gps_ts").alias("since"), F.max("gps_ts").alias("until"))
        # Earlier days fall to the filter on end_ts by their files' statistics.
        first, last = new.agg(F.min("gps_ts"), F.max("gps_ts")).first()
        near = self.trips.read().where((F.col("end_ts") >= hours_ago(naive_literal(first), self.pause))
                                       & (F.col("start_ts") <= hours_ago(naive_literal(last), -self.pause)))
        touched = saved(near.join(spans, "vehicle_id").where(
            (F.col("end_ts") >= hours_ago("since", self.pause)) & (F.col("start_ts") <= hours_ago("until", -self.pause))
        ).select("vehicle_id", "start_ts", "end_ts", "day"), "touched")
        self.points.replace(days, last_reports(self.points.read_days(days).unionByName(new)))

        spans = spans.unionByName(touched.select("vehicle_id", F.col("start_ts").alias("since"), F.col("end_ts").alias("until"))) \
            .groupBy("vehicle_id").agg(F.min("since").alias("since"), F.max("until").alias("until"))
        first, last = spans.agg(F.min("since"), F.max("until")).first()
        again = self.points.read().where(F.col("day").between(F.to_date(naive_literal(first)), F.to_date(naive_literal(last)))) \
            .join(spans, "vehicle_id").where("gps_ts between since and until")
        cut = saved(vehicle_trips(again, self.pause).withColumn("day", F.to_date("start_ts")), "trips")

        days = _days(cut.select("day").union(touched.select("day")))
        others = self.trips.read_days(days).join(touched, ["vehicle_id", "start_ts"], "left_anti")
        trips = saved(others.unionByName(cut), "trips")
        # The trips come last: until they are written, landing the batch again finds the same days.
        self.account.replace(days, daily_service(trips))
        self.trips.replace(days, trips)
