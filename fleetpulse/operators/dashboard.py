"""Dashboard datasets over the metric history and the detail table.

Every view takes the deduplicated metric history and an explicit ``as_of``
clock, so results are reproducible. The shared filter is a look-back from
``as_of`` (no upper bound), an optional carrier selection (empty keeps every
carrier) and a roll-up level.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.labels import (
    hour_text, label_id_name, label_long, label_short, state_color,
)
from fleetpulse.functions.times import hours_ago, whole_minutes_between
from fleetpulse.operators.rollup import filter_level, latest_per_carrier, latest_per_route
from fleetpulse.schemas import LEVEL_CARRIER, LEVEL_ROUTE, METRIC_COLUMNS

LOOKBACK_PRESETS_HOURS = (1, 3, 6, 12, 24, 72, 168)
DEFAULT_LOOKBACK_HOURS = 24
TOP_K = 15
MIN_FLEET = 5
MAP_POINTS = 1000
MAP_MINUTES = 15


def ntz_literal(value: str | datetime) -> Column:
    """A naive timestamp literal from ISO text or a naive datetime."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def lookback(metrics: DataFrame, as_of, hours: float = DEFAULT_LOOKBACK_HOURS,
             inclusive: bool = True) -> DataFrame:
    """Rows since ``as_of`` minus ``hours`` (``>=``, or ``>`` when not inclusive)."""
    cutoff = hours_ago(ntz_literal(as_of), hours)
    ts = F.col("snapshot_ts")
    return metrics.where(ts >= cutoff if inclusive else ts > cutoff)


def filter_carriers(metrics: DataFrame, carrier_ids=()) -> DataFrame:
    """Rows of the selected carriers; an empty selection keeps every row."""
    ids = [int(i) for i in (carrier_ids or ())]
    return metrics.where(F.col("carrier_id").isin(ids)) if ids else metrics


def filter_min_fleet(metrics: DataFrame, n: int = MIN_FLEET) -> DataFrame:
    """Rows of at least ``n`` vehicles."""
    return metrics.where(F.col("total") >= n)


def dashboard_filter(metrics: DataFrame, as_of, hours: float = DEFAULT_LOOKBACK_HOURS,
                     carrier_ids=(), level: str | None = None) -> DataFrame:
    """The dashboard's shared filter: look-back, carrier selection, level."""
    out = filter_carriers(lookback(metrics, as_of, hours), carrier_ids)
    return filter_level(out, level) if level else out


def with_names(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Left lookup of the carrier name (carriers: carrier_id, name).

    The dimension is small; the planner broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join beyond.
    """
    return df.join(carriers.select("carrier_id", "name"), "carrier_id", "left")


def board_rows(metrics: DataFrame, min_fleet: int = MIN_FLEET) -> DataFrame:
    """The few rows of the metric history that decide every board and ranking.

    For each carrier and each of its routes: the newest row, and the newest one of at
    least ``min_fleet`` vehicles. A look-back has no end, so the newest row in it is
    the newest of all, or none: ``fleet_kpis``, the boards, the composition and both
    rankings return the same from these rows as from all, for any clock and look-back.
    ``metrics`` has one row per metric key.
    """
    rest = [c for c in METRIC_COLUMNS if c not in ("carrier_id", "level", "route", "snapshot_ts", "ingest_key")]
    row = F.struct("snapshot_ts", "ingest_key", *rest)
    newest = F.array(F.max(row), F.max(F.when(F.col("total") >= min_fleet, row)))
    picked = metrics.groupBy("carrier_id", "level", "route").agg(F.array_distinct(F.array_compact(newest)).alias("rows"))
    return picked.select("carrier_id", "level", "route", F.inline("rows")).select(*METRIC_COLUMNS)


LABEL_STYLES = {"id_name": label_id_name, "short": label_short, "long": label_long}


def label_carriers(df: DataFrame, carriers: DataFrame, style: str = "id_name", out: str = "label") -> DataFrame:
    """Adds a carrier label column in one of three styles.

    ``id_name``: ``"{id} - {name}"`` or ``Unknown``; ``short``: the name or
    ``Op {id}``; ``long``: the name or ``Carrier {id}``.
    """
    make = LABEL_STYLES[style]
    named = df.join(carriers.select("carrier_id", F.col("name").alias("_name")), "carrier_id", "left")
    return named.withColumn(out, make(F.col("carrier_id"), F.col("_name"))).drop("_name")


def fleet_kpis(metrics: DataFrame, as_of, hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=()) -> DataFrame:
    """Fleet headline figures over each carrier's latest row in the look-back.

    One row (none when no carrier-level row is in the look-back): sums of
    total, moving and not_moving, the carrier count, and the moving share of
    the sums, unrounded, 0 when the total is 0.
    """
    latest = latest_per_carrier(dashboard_filter(metrics, as_of, hours, carrier_ids))
    sums = latest.agg(
        F.sum("total").alias("total"), F.sum("moving").alias("moving"),
        F.sum("not_moving").alias("not_moving"), F.count(F.lit(1)).alias("carriers"))
    pct = F.coalesce(F.try_divide(F.col("moving").cast("double"), F.col("total").cast("double")) * 100.0,
                     F.lit(0.0))
    return sums.where(F.col("carriers") > 0).select(
        "total", "moving", "not_moving", "carriers", pct.alias("pct_moving"))


def carrier_board(metrics: DataFrame, carriers: DataFrame, as_of,
                  hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=()) -> DataFrame:
    """Latest status per carrier with its ``id - name`` label, largest fleets first."""
    latest = with_names(latest_per_carrier(dashboard_filter(metrics, as_of, hours, carrier_ids)), carriers)
    return latest.select(
        "carrier_id", label_id_name(F.col("carrier_id"), F.col("name")).alias("label"),
        "total", "moving", "not_moving", "pct_moving", "snapshot_ts",
    ).orderBy(F.desc("total"), "snapshot_ts", "carrier_id")


def fleet_composition(metrics: DataFrame, carriers: DataFrame, as_of,
                      hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=()) -> DataFrame:
    """Moving and not-moving vehicles per labelled carrier, smallest fleets first."""
    latest = with_names(latest_per_carrier(dashboard_filter(metrics, as_of, hours, carrier_ids)), carriers)
    return latest.select(
        "carrier_id", label_id_name(F.col("carrier_id"), F.col("name")).alias("label"),
        "moving", "not_moving", "total", "snapshot_ts",
    ).orderBy("total", "snapshot_ts", "carrier_id").drop("snapshot_ts")


ROUTE_BOARD_COLUMNS = ["route", "carrier_id", "carrier_label", "total", "moving", "not_moving",
                       "pct_moving", "snapshot_ts"]


def _route_rows(latest: DataFrame, carriers: DataFrame) -> DataFrame:
    return with_names(latest, carriers).select(
        "route", "carrier_id", label_short(F.col("carrier_id"), F.col("name")).alias("carrier_label"),
        "total", "moving", "not_moving", "pct_moving", "snapshot_ts")


def route_board(metrics: DataFrame, carriers: DataFrame, as_of,
                hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=()) -> DataFrame:
    """Latest row per route with its carrier's short label, largest fleets first."""
    latest = latest_per_route(dashboard_filter(metrics, as_of, hours, carrier_ids))
    return _route_rows(latest, carriers).orderBy(F.desc("total"), "snapshot_ts", "carrier_id", "route")


def _top(rows: DataFrame, measure: str, k: int) -> DataFrame:
    order = [F.desc(measure), F.asc("snapshot_ts"), F.asc("carrier_id"), F.asc("route")]
    # Top-k first (a bounded per-partition heap), then number the k rows.
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy("rank")


def top_routes_by_fleet(metrics: DataFrame, carriers: DataFrame, as_of,
                        hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=(), k: int = TOP_K) -> DataFrame:
    """The k routes with the most vehicles on their latest row."""
    latest = latest_per_route(dashboard_filter(metrics, as_of, hours, carrier_ids))
    return _top(_route_rows(latest, carriers), "total", k)


def top_routes_by_activity(metrics: DataFrame, carriers: DataFrame, as_of,
                           hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=(), k: int = TOP_K,
                           min_fleet: int = MIN_FLEET) -> DataFrame:
    """The k routes with the highest moving share among rows of at least
    ``min_fleet`` vehicles. The fleet filter comes before the latest-row
    pick, so a route that shrank is ranked on its last qualifying row."""
    eligible = filter_min_fleet(dashboard_filter(metrics, as_of, hours, carrier_ids), min_fleet)
    return _top(_route_rows(latest_per_route(eligible), carriers), "pct_moving", k)


def hourly_heatmap(metrics: DataFrame, carriers: DataFrame) -> DataFrame:
    """Mean stored moving percentage by carrier and hour of day, pooled across days.

    The mean is plain (unweighted by fleet size) and unrounded; hours with no
    rows get no row.
    """
    rows = filter_level(metrics, LEVEL_CARRIER).groupBy(
        "carrier_id", F.hour("snapshot_ts").alias("hour")).agg(F.avg("pct_moving").alias("pct_moving_mean"))
    return with_names(rows, carriers).select(
        "carrier_id", F.col("hour").cast("int").alias("hour"),
        label_id_name(F.col("carrier_id"), F.col("name")).alias("label"),
        hour_text(F.col("hour")).alias("hour_text"), "pct_moving_mean")


def hourly_heatmap_wide(metrics: DataFrame, carriers: DataFrame) -> DataFrame:
    """The heatmap with one row per carrier and one column per observed hour
    (``HH:00``); hours a carrier lacks are null. At most 24 columns."""
    long = hourly_heatmap(metrics, carriers)
    return long.groupBy("carrier_id", "label").pivot("hour_text").agg(F.first("pct_moving_mean")) \
        .orderBy("carrier_id")


def activity_series(metrics: DataFrame, carriers: DataFrame, as_of,
                    hours: float = DEFAULT_LOOKBACK_HOURS, carrier_ids=()) -> DataFrame:
    """Per-carrier series of moving vehicles and moving share in the look-back,
    as stored: no resampling or gap filling."""
    rows = dashboard_filter(metrics, as_of, hours, carrier_ids, LEVEL_CARRIER)
    return with_names(rows, carriers).select(
        "snapshot_ts", "carrier_id", label_id_name(F.col("carrier_id"), F.col("name")).alias("label"),
        "moving", "pct_moving").orderBy("snapshot_ts", "carrier_id")


def mean_moving(metrics: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Mean moving vehicles per carrier over a strict look-back (``>``).

    Snapshots where a carrier has no row do not count as zero.
    """
    rows = filter_level(lookback(metrics, as_of, hours, inclusive=False), LEVEL_CARRIER)
    return rows.groupBy("carrier_id").agg(F.avg("moving").alias("mean_moving"))


def data_staleness(metrics: DataFrame, as_of) -> DataFrame:
    """Newest snapshot of the whole table and its age in whole minutes at ``as_of``."""
    newest = metrics.agg(F.max("snapshot_ts").alias("newest_ts"))
    return newest.select("newest_ts", whole_minutes_between(F.col("newest_ts"), ntz_literal(as_of))
                         .cast("bigint").alias("minutes_old"))


def available_carriers(metrics: DataFrame, carriers: DataFrame, as_of,
                       hours: float = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Carriers with any row in the look-back, at either level, labelled and sorted."""
    ids = lookback(metrics, as_of, hours).select("carrier_id").distinct()
    return with_names(ids, carriers).select(
        "carrier_id", label_id_name(F.col("carrier_id"), F.col("name")).alias("label")).orderBy("carrier_id")


def lookback_metrics(metrics: DataFrame, as_of, hours: float = DEFAULT_LOOKBACK_HOURS,
                     carrier_ids=(), level: str = LEVEL_ROUTE) -> DataFrame:
    """Metric rows under the shared filter, columns unchanged."""
    return dashboard_filter(metrics, as_of, hours, carrier_ids, level)


def recent_positions(detail: DataFrame, as_of, minutes: float = MAP_MINUTES) -> DataFrame:
    """Observations captured since ``as_of`` minus ``minutes``."""
    return detail.where(F.col("snapshot_ts") >= hours_ago(ntz_literal(as_of), minutes / 60.0))


def sample_positions(rows: DataFrame, n: int = MAP_POINTS, seed: int = 0) -> DataFrame:
    """All rows when there are at most ``n``, else exactly ``n`` drawn at random
    without replacement. The draw orders rows by a seeded hash of their key,
    a top-n selection that never sorts the whole input."""
    draw = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("ingest_key"), F.col("pos").cast("string")))
    return rows.withColumn("_draw", draw).orderBy("_draw", "ingest_key", "pos").limit(n).drop("_draw")


def position_map(detail: DataFrame, carriers: DataFrame, as_of, minutes: float = MAP_MINUTES,
                 n: int = MAP_POINTS, seed: int = 0) -> DataFrame:
    """Map points for vehicles seen in the last ``minutes``: position, state and
    its colour, plate, route, carrier name and current speed. The look-back
    and carrier filters of the dashboard do not apply."""
    points = sample_positions(recent_positions(detail, as_of, minutes), n, seed)
    return with_names(points, carriers).select(
        "ingest_key", "pos", "snapshot_ts", "lat", "lon", "state",
        state_color(F.col("state")).alias("color"), "vehicle_id", "route",
        label_long(F.col("carrier_id"), F.col("name")).alias("carrier_name"), "speed_current")
