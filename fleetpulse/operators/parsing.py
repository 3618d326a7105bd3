"""Envelopes to typed observations.

A position string is ``;``-separated without quoting and holds up to four
12-field transmission blocks, newest first. The first block gives the GPS
time, plate, position, carrier, route and direction; every block gives a
speed (fields 4, 16, 28 and 40). The parse is one narrow stage: explode the
envelope's list, split each string, and compute every field with built-in
expressions, so no row leaves the JVM and nothing is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import round_like_python_1, strict_double, truncate_to_long
from fleetpulse.functions.times import minutes_between, parse_capture_time, parse_gps_time
from fleetpulse.schemas import (
    OBSERVATION_COLUMNS, STATE_DWELLING, STATE_MOVING, STATE_STOPPED,
)

BLOCK_FIELDS = 12
SPEED_FIELDS = (4, 16, 28, 40)
MAX_AGE_MIN = 10.0
MOVING_KMH = 5.0

# Reasons a position string gives no observation, in the order they are checked.
REJECT_REASONS = ("short", "no_speed", "bad_gps_time", "stale", "bad_carrier", "bad_position")


def envelope_times(envelopes: DataFrame) -> DataFrame:
    """Adds ``snapshot_ts``, the parsed capture time (null when invalid)."""
    return envelopes.withColumn("snapshot_ts", parse_capture_time(F.col("fecha_consulta")))


def explode_positions(envelopes: DataFrame) -> DataFrame:
    """One row per position string of every envelope whose capture time parses.

    Columns: ingest_key, snapshot_ts, pos (0-based list index) and raw. A null
    list yields nothing.
    """
    timed = envelope_times(envelopes).where(F.col("snapshot_ts").isNotNull())
    return timed.select("ingest_key", "snapshot_ts", F.posexplode("posiciones").alias("pos", "raw"))


def classify_positions(envelopes: DataFrame, max_age_min: float = MAX_AGE_MIN,
                       moving_kmh: float = MOVING_KMH) -> DataFrame:
    """Every position string with its decoded fields and ``reason``.

    ``reason`` is null for a string that gives an observation, else the first
    rule it breaks (see ``REJECT_REASONS``). The typed fields are produced by
    an ``inline`` generator: the optimizer cannot push the ``reason`` filter
    below it, so the text parsing runs once per string instead of once per
    use. The fields are decoded inside ``transform``: written out in the stage's
    generated code they make a method too long for the JVM to compile, and the
    whole stage is then interpreted, several times slower.
    """
    def leaf(f):
        return F.struct(
            F.size(f).alias("n_fields"),
            *[strict_double(F.get(f, i)).alias(f"s{k}") for k, i in enumerate(SPEED_FIELDS)],
            parse_gps_time(F.get(f, 0)).alias("gps_ts"),
            F.get(f, 1).alias("vehicle_id"),
            truncate_to_long(strict_double(F.get(f, 6))).alias("carrier_id"),
            F.get(f, 7).alias("route"),
            F.get(f, 8).alias("direction"),
            strict_double(F.get(f, 2)).alias("lat"),
            strict_double(F.get(f, 3)).alias("lon"),
        )

    fields = F.split(F.coalesce("raw", F.lit("")), ";", -1)
    typed = explode_positions(envelopes).select(
        "ingest_key", "snapshot_ts", "pos", "raw", F.inline(F.transform(F.array(fields), leaf)))
    speeds = [F.col(f"s{k}") for k in range(len(SPEED_FIELDS))]
    n_valid = sum((s.isNotNull().cast("int") for s in speeds), F.lit(0))
    # Python-style left-to-right sum over the valid speeds; a skipped slot adds 0.0.
    total = F.lit(0.0)
    for s in speeds:
        total = total + F.coalesce(s, F.lit(0.0))
    speed_max = F.greatest(*speeds)
    age = minutes_between(F.col("gps_ts"), F.col("snapshot_ts"))
    reason = (
        F.when(F.col("n_fields") < BLOCK_FIELDS, F.lit("short"))
        .when(n_valid == 0, F.lit("no_speed"))
        .when(F.col("gps_ts").isNull(), F.lit("bad_gps_time"))
        .when(age > F.lit(float(max_age_min)), F.lit("stale"))
        .when(F.col("carrier_id").isNull(), F.lit("bad_carrier"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_position"))
    )
    state = (
        F.when(speed_max > F.lit(float(moving_kmh)), F.lit(STATE_MOVING))
        .when(speed_max > F.lit(0.0), F.lit(STATE_DWELLING))
        .otherwise(F.lit(STATE_STOPPED))
    )
    return typed.select(
        "ingest_key", "snapshot_ts", "pos", "raw", "vehicle_id", "carrier_id", "route", "direction",
        "lat", "lon",
        F.coalesce(*speeds).alias("speed_current"),
        speed_max.alias("speed_max"),
        F.least(*speeds).alias("speed_min"),
        round_like_python_1(F.try_divide(total, n_valid.cast("double"))).alias("speed_avg"),
        state.alias("state"),
        age.alias("age_min"),
        reason.alias("reason"),
    )


def observations_from_classified(classified: DataFrame) -> DataFrame:
    """Accepted rows of ``classify_positions`` in the observation schema."""
    return classified.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def rejections_from_classified(classified: DataFrame) -> DataFrame:
    """Dropped rows of ``classify_positions``: ingest_key, pos, raw, reason."""
    return classified.where(F.col("reason").isNotNull()).select("ingest_key", "pos", "raw", "reason")


def parse_positions(envelopes: DataFrame, max_age_min: float = MAX_AGE_MIN,
                    moving_kmh: float = MOVING_KMH) -> DataFrame:
    """Envelopes to observations; malformed, unparsable or stale strings drop out.

    Keeps strings with at least 12 fields, a valid speed, a parsable GPS
    time at most ``max_age_min`` old (future times included), and numeric
    carrier, latitude and longitude. The motion state is ``moving`` when the
    fastest of the block speeds exceeds ``moving_kmh``, ``dwelling`` when it
    is above zero, else ``stopped``.
    """
    return observations_from_classified(classify_positions(envelopes, max_age_min, moving_kmh))


def rejected_positions(envelopes: DataFrame, max_age_min: float = MAX_AGE_MIN) -> DataFrame:
    """Position strings that ``parse_positions`` drops, with the first rule broken.

    Envelopes with an unparsable capture time or a null list are not listed;
    ``envelope_audit`` accounts for them.
    """
    return rejections_from_classified(classify_positions(envelopes, max_age_min))
