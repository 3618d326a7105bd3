"""Vehicle tracks, the trips they consist of, and the spacing of vehicles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.geo import great_circle_km, on_globe
from fleetpulse.functions.numbers import strict_double
from fleetpulse.functions.times import epoch_hour, hours_ago, parse_gps_time
from fleetpulse.operators.parsing import BLOCK_FIELDS, SPEED_FIELDS
from fleetpulse.operators.rollup import latest_by

MAX_PAUSE_HOURS = 1
SERVICE = ["carrier_id", "route", "direction"]


TRACK_COLUMNS = ["vehicle_id", "gps_ts", *SERVICE, "lat", "lon", "speed"]
REPORT_ORDER = ["ingest_key", "pos", "block"]


def vehicle_tracks(classified: DataFrame) -> DataFrame:
    """Every GPS point that the accepted position strings hold, one per plate and GPS time.

    Takes ``classify_positions``. Each of a string's up to four transmission
    blocks gives a point if its GPS time and position are valid, whatever its
    age. Of a point reported more than once the last report stays.
    """
    return last_reports(reported_points(classified)).select(*TRACK_COLUMNS)


def last_reports(points: DataFrame) -> DataFrame:
    """One row per plate and GPS time, the last report of it."""
    return latest_by(points, ["vehicle_id", "gps_ts"], REPORT_ORDER)


def reported_points(classified: DataFrame) -> DataFrame:
    """Every report of a GPS point, with its place in the feed (``REPORT_ORDER``)."""
    def point(fields, block):
        at = block * BLOCK_FIELDS
        return F.struct(
            F.lit(block).alias("block"), parse_gps_time(F.get(fields, at)).alias("gps_ts"),
            strict_double(F.get(fields, at + 2)).alias("lat"), strict_double(F.get(fields, at + 3)).alias("lon"),
            strict_double(F.get(fields, at + 4)).alias("speed"))

    accepted = classified.where(F.col("reason").isNull())
    # Inside the generator each string is split once, not once per field.
    points = F.flatten(F.transform(F.array(F.split("raw", ";", -1)), lambda fields: F.array(
        *[point(fields, block) for block in range(len(SPEED_FIELDS))])))
    found = accepted.select("vehicle_id", *SERVICE, "ingest_key", "pos", F.inline(points))
    return found.where(F.col("gps_ts").isNotNull() & on_globe(F.col("lat"), F.col("lon"))) \
        .select(*TRACK_COLUMNS, *REPORT_ORDER)


def _runs(rows: DataFrame, keys: list[str], start: str, end: str, first: str, last: str,
          max_pause_hours: float) -> DataFrame:
    """Numbers the runs of rows in ``keys`` by time (``run``) and gives each row's
    distance from the one before it in its run (``gap_km``).

    A run ends where carrier, route or direction change or after a long pause.
    """
    ordered = Window.partitionBy(*keys).orderBy(start)
    before = F.lag(F.struct(*SERVICE, F.col(end).alias("end"), F.col(last).alias("point"))).over(ordered)
    same = F.lit(True)
    for c in SERVICE:
        same = same & F.col(c).eqNullSafe(F.col(f"before.{c}"))
    goes_on = F.col("before").isNotNull() & same & (F.col("before.end") >= hours_ago(start, max_pause_hours))
    km = great_circle_km(F.col("before.point.lat"), F.col("before.point.lon"), F.col(f"{first}.lat"), F.col(f"{first}.lon"))
    return rows.withColumn("before", before).withColumn("goes_on", F.coalesce(goes_on, F.lit(False))) \
        .withColumn("run", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(ordered)) \
        .withColumn("gap_km", F.when(F.col("goes_on"), km).otherwise(0.0)).drop("before", "goes_on")


def vehicle_trips(tracks: DataFrame, max_pause_hours: float = MAX_PAUSE_HOURS, counted: tuple[str, ...] = ()) -> DataFrame:
    """Longest runs of a vehicle's points on one carrier, route and direction.

    Points at most ``max_pause_hours`` apart belong together. Boolean columns
    named in ``counted`` become the number of a trip's points where they hold. Points are first
    joined to stretches within each clock hour, then the few stretches of a
    vehicle to trips, so no task sorts all points of a busy plate.
    """
    point = F.struct("lat", "lon")
    rows = tracks.withColumns({"hour": epoch_hour(F.col("gps_ts")), "point": point})
    hourly = _runs(rows, ["vehicle_id", "hour"], "gps_ts", "gps_ts", "point", "point", max_pause_hours)
    stretches = hourly.groupBy("vehicle_id", "hour", "run").agg(
        *[F.first(c).alias(c) for c in SERVICE],  # equal within a run
        F.min("gps_ts").alias("start_ts"), F.max("gps_ts").alias("end_ts"),
        F.min_by("point", "gps_ts").alias("first"), F.max_by("point", "gps_ts").alias("last"),
        F.count(F.lit(1)).alias("points"), F.sum("gap_km").alias("km"), F.max("speed").alias("speed_peak"),
        *[F.count_if(c).alias(c) for c in counted],
    ).drop("run")
    joined = _runs(stretches, ["vehicle_id"], "start_ts", "end_ts", "first", "last", max_pause_hours)
    return joined.groupBy("vehicle_id", "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        *[F.first(c).alias(c) for c in SERVICE],
        F.sum("points").alias("points"), F.sum(F.col("km") + F.col("gap_km")).alias("km"),
        F.max("speed_peak").alias("speed_peak"), *[F.sum(c).alias(c) for c in counted],
    ).drop("run")


def route_spacing(detail: DataFrame) -> DataFrame:
    """How close vehicles on one route and direction are to each other, per snapshot.

    A plate counts once per snapshot, with its last row; vehicles out of
    service (route ``''``) or off the globe are left out, and so are groups of one.
    The vehicles of a route at one instant are few, so they are compared
    inside one array; no pair becomes a row.
    """
    last = latest_by(detail.select("snapshot_ts", "vehicle_id", "ingest_key", "pos", "route", "direction", "lat", "lon"),
                     ["snapshot_ts", "vehicle_id"], ["ingest_key", "pos"])
    placed = last.where((F.col("route") != "") & on_globe(F.col("lat"), F.col("lon")))
    groups = placed.groupBy("snapshot_ts", "route", "direction") \
        .agg(F.collect_list(F.struct("lat", "lon")).alias("at")).where(F.size("at") > 1)

    def nearest(one, i):
        others = F.filter("at", lambda _, k: k != i)
        return F.array_min(F.transform(others, lambda o: great_circle_km(one["lat"], one["lon"], o["lat"], o["lon"])))

    near = groups.select("snapshot_ts", "route", "direction", F.transform("at", nearest).alias("km"))
    total = F.aggregate("km", F.lit(0.0), lambda a, b: a + b)
    vehicles = F.size("km").cast("bigint")
    # A mean of equal distances may round to just below them.
    return near.select("snapshot_ts", "route", "direction", vehicles.alias("vehicles"), F.array_min("km").alias("closest_km"),
                       F.greatest(total / vehicles, F.array_min("km")).alias("nearest_mean_km"))
