"""What the tracks tell about the street network: speeds, depots and usual routes.

The feed has no map, so places are squares of a grid in degrees. Points are first
reduced to one row per square and vehicle (and hour), which bounds what a busy
terminal or street sends to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.carriers import strip_text
from fleetpulse.operators.tracks import vehicle_trips
from fleetpulse.sources.stores import saved

STREET_SQUARES = 200  # squares per degree, about 500 m wide
DEPOT_SQUARES = 1000  # about 100 m wide
CELL = ["cell_lat", "cell_lon"]


def _squares(per_degree: int) -> list[Column]:
    return [F.floor(F.col(at) * F.lit(float(per_degree))).alias(cell) for at, cell in zip(("lat", "lon"), CELL)]


def _around(lat: Column, lon: Column) -> Column:
    """A square and the eight that touch it, as an array."""
    return F.array(*[F.struct((lat + i).alias(CELL[0]), (lon + j).alias(CELL[1])) for i in (-1, 0, 1) for j in (-1, 0, 1)])


def street_speeds(tracks: DataFrame) -> DataFrame:
    """Mean speed per square and hour of day of vehicles in service, and its ratio to the square's mean.

    Standing vehicles count; points without a speed or with a negative one don't.
    """
    served = tracks.where((F.col("route") != "") & (F.col("speed") >= 0))
    by_vehicle = served.groupBy(*_squares(STREET_SQUARES), F.hour("gps_ts").alias("hour"), "vehicle_id") \
        .agg(F.count(F.lit(1)).alias("points"), F.sum("speed").alias("speeds"))
    hours = by_vehicle.groupBy(*CELL, "hour").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("vehicles"), F.sum("speeds").alias("speeds"))
    square = Window.partitionBy(*CELL)  # at most 24 rows
    mean, usual = F.col("speeds") / F.col("points"), F.sum("speeds").over(square) / F.sum("points").over(square)
    return hours.select(*CELL, "hour", "points", "vehicles", mean.alias("speed_mean"), usual.alias("usual")) \
        .withColumn("speed_ratio", F.try_divide("speed_mean", "usual")).drop("usual")


def find_depots(tracks: DataFrame) -> DataFrame:
    """Places where vehicles mostly stand: touching squares with at least half of their
    points standing, and these from two or more vehicles.

    Each place is named after its smallest square. Plates that differ only in
    outer white space are one vehicle.
    """
    standing = F.col("speed") <= 0
    by_vehicle = saved(tracks.where(F.col("speed").isNotNull())
                       .groupBy(*_squares(DEPOT_SQUARES), strip_text(F.col("vehicle_id")).alias("vehicle")).agg(
        F.count(F.lit(1)).alias("seen"), F.count_if(standing).alias("points"),
        F.sum(F.when(standing, F.col("lat"))).alias("lats"), F.sum(F.when(standing, F.col("lon"))).alias("lons")), "standing")
    parking = by_vehicle.groupBy(*CELL).agg(
        F.sum("seen").alias("seen"), F.sum("points").alias("points"), F.count_if(F.col("points") > 0).alias("vehicles")
    ).where("2 * points >= seen and vehicles >= 2")
    places = touching_squares(parking)
    stood = by_vehicle.where("points > 0").join(places, CELL).groupBy("place", "vehicle").agg(
        *[F.sum(c).alias(c) for c in ("points", "lats", "lons")])
    sizes = places.groupBy("place").agg(F.count(F.lit(1)).alias("squares"))
    totals = stood.groupBy("place").agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("vehicles"),
                                        F.sum("lats").alias("lats"), F.sum("lons").alias("lons"))
    return totals.join(sizes, "place").select(
        "place.*", "squares", "points", "vehicles", (F.col("lats") / F.col("points")).alias("lat"),
        (F.col("lons") / F.col("points")).alias("lon"))


def touching_squares(squares: DataFrame) -> DataFrame:
    """Gives each square its ``place``: the smallest square it touches, directly or through others.

    In each round a square takes the smallest place around it, hands it to the
    square its old place is named after, and then moves on to its new place's own
    place. Long chains so shorten by half or more; a checksum tells when nothing moves.
    """
    cell = F.struct(*CELL)
    state = saved(squares.select(cell.alias("cell"), cell.alias("place")), "places")
    before = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("cell", "place"))).first()
        if now == before:
            return state.select("cell.*", "place")
        before = now
        around = state.select("cell", "place", F.explode(_around(F.col("cell.cell_lat"), F.col("cell.cell_lon"))).alias("at"))
        near = around.groupBy("at").agg(F.min("place").alias("low"), F.max(F.when(F.col("at") == F.col("cell"), F.col("place"))).alias("old")) \
            .where(F.col("old").isNotNull())
        moved = near.select(F.explode(F.array("at", "old")).alias("cell"), "low").groupBy("cell").agg(F.min("low").alias("place"))
        onward = moved.select(F.col("cell").alias("place"), F.col("place").alias("next"))
        state = saved(moved.join(onward, "place").select("cell", F.col("next").alias("place")), "places")


def route_deviations(tracks: DataFrame) -> DataFrame:
    """Trips with the number of their points where no other vehicle of the route drives.

    A point is off route if no other vehicle has a point of the same route and
    direction in its square or the eight around it. Trips out of service (route
    ``''``) are left out. Plates that differ only in outer white space are one vehicle.
    """
    service = ["route", "direction"]
    tracks = saved(tracks.withColumns(dict(zip(CELL, _squares(STREET_SQUARES)))), "tracks")
    visits = tracks.where(F.col("route") != "").select(*service, *CELL, strip_text(F.col("vehicle_id")).alias("vehicle")).distinct()
    around = visits.select(*service, "vehicle", F.inline(_around(F.col("cell_lat"), F.col("cell_lon"))))
    # Where the smallest and greatest plate around are equal, only one vehicle comes by.
    lonely = around.groupBy(*service, *CELL).agg(F.min("vehicle").alias("low"), F.max("vehicle").alias("high")) \
        .where("low = high").select(*service, *CELL, F.lit(True).alias("off_points"))
    trips = vehicle_trips(tracks.join(lonely, [*service, *CELL], "left"), counted=("off_points",))
    peers = visits.select(*service, "vehicle").distinct().groupBy(*service).agg((F.count(F.lit(1)) - 1).alias("peers"))
    return trips.join(peers, service).select(
        "vehicle_id", "start_ts", "carrier_id", *service, "points", "off_points", "peers")
