"""Feed quality audits and summaries over the fleet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import pct_one_decimal, round_like_python_1
from fleetpulse.functions.times import minutes_between, parse_capture_time, whole_minutes_between
from fleetpulse.operators.ordered import prefix_aggregate
from fleetpulse.operators.rollup import filter_level, latest_by
from fleetpulse.schemas import LEVEL_CARRIER, LEVEL_ROUTE, STATE_MOVING

RETENTION_MINUTES = 168 * 60
CAPTURE_INTERVAL_MIN = 10.0


def envelope_audit(envelopes: DataFrame, classified: DataFrame) -> DataFrame:
    """One validation row per landed envelope.

    ``classified`` is ``classify_positions(envelopes)``. A redelivery repeats
    an earlier-keyed envelope's non-null capture time and identical list (same
    strings in the same order, null lists equal). Lists are compared through
    a SHA-256 digest of their JSON text, so only 32 bytes per envelope are
    shuffled, not the list.
    """
    snap = parse_capture_time(F.col("fecha_consulta"))
    base = envelopes.select(
        "ingest_key", "fecha_consulta", "landed_at", snap.alias("snapshot_ts"),
        F.when(F.col("posiciones").isNull(), F.lit(0)).otherwise(F.size("posiciones")).alias("n_strings"),
        F.coalesce(F.sha2(F.to_json(F.col("posiciones")), 256), F.lit("")).alias("_digest"),
        F.col("posiciones").isNull().alias("_null_list"),
    )
    first = base.where(F.col("fecha_consulta").isNotNull()).groupBy("fecha_consulta", "_null_list", "_digest") \
        .agg(F.min("ingest_key").alias("_first_key"))
    accepted = classified.groupBy("ingest_key").agg(F.count_if(F.col("reason").isNull()).alias("accepted"))
    joined = base.join(first, ["fecha_consulta", "_null_list", "_digest"], "left") \
        .join(accepted, "ingest_key", "left")
    acc = F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint")
    return joined.select(
        "ingest_key", "snapshot_ts",
        (F.col("snapshot_ts").isNotNull() & (F.col("n_strings") > 0)).alias("valid"),
        F.col("n_strings").cast("int").alias("n_strings"),
        acc.alias("accepted"),
        F.when(F.col("snapshot_ts").isNull(), F.col("n_strings").cast("bigint"))
         .otherwise(F.col("n_strings").cast("bigint") - acc).alias("rejected"),
        F.coalesce(F.col("ingest_key") > F.col("_first_key"), F.lit(False)).alias("redelivery"),
        whole_minutes_between(F.col("snapshot_ts"), F.col("landed_at")).cast("bigint").alias("late_min"),
    )


def late_envelopes(envelopes: DataFrame, retention_minutes: int = RETENTION_MINUTES) -> DataFrame:
    """Envelopes that landed after a later-captured envelope had landed.

    In ingest_key (arrival) order, an envelope is late when an earlier one
    has a greater capture time; ``behind_min`` is how far it trails the
    greatest earlier capture time, and ``expired`` says whether that exceeds
    the detail retention.
    """
    timed = envelopes.select("ingest_key", "landed_at", parse_capture_time(F.col("fecha_consulta"))
                             .alias("snapshot_ts")).where(F.col("snapshot_ts").isNotNull())
    scanned = prefix_aggregate(timed, "ingest_key", "snapshot_ts", "max", inclusive=False, out="_ahead")
    behind = whole_minutes_between(F.col("snapshot_ts"), F.col("_ahead")).cast("bigint")
    return scanned.where(F.col("_ahead") > F.col("snapshot_ts")).select(
        "ingest_key", "snapshot_ts", "landed_at", behind.alias("behind_min"),
        (behind > retention_minutes).alias("expired"))


def capture_gaps(obs: DataFrame, interval_min: float = CAPTURE_INTERVAL_MIN) -> DataFrame:
    """Missed polls: consecutive snapshots with observations more than
    ``interval_min`` apart. Redeliveries add nothing."""
    snaps = obs.select("snapshot_ts").distinct()
    scanned = prefix_aggregate(snaps, "snapshot_ts", "snapshot_ts", "max", inclusive=False, out="from_ts")
    gap = minutes_between(F.col("from_ts"), F.col("snapshot_ts"))
    return scanned.where(F.col("from_ts").isNotNull() & (gap > interval_min)).select(
        "from_ts", F.col("snapshot_ts").alias("to_ts"), gap.alias("gap_min"))


def _multi(df: DataFrame, key: str, rows_from: str | None = None) -> DataFrame:
    # Two-stage: (key, carrier) partials first, so a hot key is reduced map-side.
    per_pair = df.groupBy(key, "carrier_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy(key).agg(
        F.count(F.lit(1)).alias("carriers"),
        F.array_sort(F.collect_list("carrier_id")).alias("carrier_ids"),
        F.sum("n").alias(rows_from or "rows"),
    ).where(F.col("carriers") >= 2)


def shared_routes(metrics: DataFrame) -> DataFrame:
    """Routes reported by two or more carriers in the metric history.

    ``carrier_ids`` is collected only over distinct carriers of one route,
    which the carrier dimension bounds.
    """
    return _multi(filter_level(metrics, LEVEL_ROUTE), "route") \
        .select("route", "carriers", "carrier_ids", "rows")


def multi_carrier_vehicles(detail: DataFrame) -> DataFrame:
    """Plates reported under two or more carriers, with those carriers and the rows."""
    return _multi(detail, "vehicle_id", "records").select("vehicle_id", "carriers", "carrier_ids", "records")


def metric_consistency(metrics: DataFrame) -> DataFrame:
    """Snapshot-carrier pairs whose route rows do not add up to the carrier row,
    that lack one of the levels, or that hold a row with moving + not_moving
    different from total. Pairs that pass give no row."""
    is_carrier = F.col("level") == LEVEL_CARRIER
    is_route = F.col("level") == LEVEL_ROUTE
    pairs = metrics.groupBy("snapshot_ts", "carrier_id").agg(
        F.max(F.when(is_carrier, F.col("total"))).alias("carrier_total"),
        F.sum(F.when(is_route, F.col("total"))).alias("route_total"),
        F.max(F.when(is_carrier, F.col("moving"))).alias("carrier_moving"),
        F.sum(F.when(is_route, F.col("moving"))).alias("route_moving"),
        F.bool_or((F.col("moving") + F.col("not_moving")) != F.col("total")).alias("bad_row"),
    )
    differs = (
        F.col("carrier_total").isNull() | F.col("route_total").isNull()
        | F.col("carrier_moving").isNull() | F.col("route_moving").isNull()
        | (F.col("carrier_total") != F.col("route_total"))
        | (F.col("carrier_moving") != F.col("route_moving"))
        | F.col("bad_row")
    )
    return pairs.where(differs).select(
        "snapshot_ts", "carrier_id", "carrier_total", "route_total", "carrier_moving", "route_moving",
        F.coalesce(F.col("bad_row"), F.lit(False)).alias("bad_row"))


def vehicle_last_position(detail: DataFrame) -> DataFrame:
    """Each plate's most recent observation (greatest snapshot_ts, then ingest_key, then pos)."""
    cols = ["vehicle_id", "snapshot_ts", "ingest_key", "pos", "carrier_id", "route", "lat", "lon",
            "state", "speed_current", "age_min"]
    last = latest_by(detail.select(*cols), ["vehicle_id"], ["snapshot_ts", "ingest_key", "pos"])
    return last.select("vehicle_id", "snapshot_ts", "carrier_id", "route", "lat", "lon", "state",
                       "speed_current", "age_min")


def daily_carrier_activity(metrics: DataFrame) -> DataFrame:
    """Per day and carrier: snapshots, mean and peak fleet, mean moving share."""
    rows = filter_level(metrics, LEVEL_CARRIER)
    return rows.groupBy(F.to_date("snapshot_ts").alias("day"), "carrier_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("total").alias("avg_total"),
        F.max("total").alias("max_total"), F.avg("pct_moving").alias("avg_pct_moving"))


def route_hourly_profile(metrics: DataFrame) -> DataFrame:
    """Per route and hour of day over the whole history: rows, mean stored
    moving share and mean fleet, all carriers of a shared route pooled."""
    rows = filter_level(metrics, LEVEL_ROUTE)
    return rows.groupBy("route", F.hour("snapshot_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pct_moving").alias("pct_moving_mean"),
        F.avg("total").alias("vehicles_mean"))


def approx_daily_vehicles(obs: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct plates per capture day and carrier.

    A DataSketches HLL sketch per group: mergeable, so the aggregation is
    partial on the map side and only sketches are shuffled. Small groups are
    counted exactly (the sketch keeps a list of hashes until it fills), and
    with ``lg_config_k = 16`` the relative standard error of large groups is
    about 0.4%.
    """
    # The sketch skips empty strings, but a blank plate is a vehicle, too.
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), "vehicle_id"), lg_config_k)
    return obs.groupBy(F.to_date("snapshot_ts").alias("day"), "carrier_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("vehicles_est"))


def speed_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the maximum reported speed per
    carrier (rank error about 1/accuracy of the rows), with the exact row count."""
    q = F.percentile_approx("speed_max", [0.5, 0.95], accuracy)
    return obs.groupBy("carrier_id").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        "carrier_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "rows")


def store_coverage(detail: DataFrame, metrics: DataFrame, retention_hours: int = 168) -> DataFrame:
    """Sizes of both stores and the detail table's time span against retention."""
    return coverage_report(detail.agg(F.count(F.lit(1)).alias("detail_rows"), F.min("snapshot_ts").alias("oldest"),
                                      F.max("snapshot_ts").alias("newest")), metrics, retention_hours)


def coverage_report(summary: DataFrame, metrics: DataFrame, retention_hours: int = 168) -> DataFrame:
    """``store_coverage`` from the detail table's one-row summary (detail_rows, oldest, newest)."""
    days = retention_hours // 24
    span = minutes_between(F.col("oldest"), F.col("newest")) / 60.0
    text = F.when(F.col("span_hours") < 24, F.concat(
        F.format_string("%.1f", round_like_python_1(F.col("span_hours"))), F.lit(f"h of {days} days"))
    ).otherwise(F.concat(F.format_string("%.1f", round_like_python_1(F.col("span_hours") / 24.0)),
                         F.lit(f" of {days} days")))
    return summary.select(
        "detail_rows", metrics.select(F.count(F.lit(1))).scalar().alias("metric_rows"),
        span.alias("span_hours"),
    ).withColumn("span_text", F.when(F.col("span_hours").isNotNull(), text))


def snapshot_board(obs: DataFrame) -> DataFrame:
    """Carrier rows of the current snapshot, largest fleets first.

    The current envelope holds the greatest capture time (the greatest
    ingest_key when that snapshot was delivered twice); only its rows are
    rolled up.
    """
    current = obs.select(F.max(F.struct("snapshot_ts", "ingest_key")).alias("m")).select("m.ingest_key")
    rows = obs.where(F.col("ingest_key") == current.scalar())
    counts = rows.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("state") == STATE_MOVING).alias("moving"))
    return counts.select("carrier_id", "total", "moving",
                         pct_one_decimal(F.col("moving"), F.col("total")).alias("pct_moving")) \
        .orderBy(F.desc("total"), "carrier_id")
