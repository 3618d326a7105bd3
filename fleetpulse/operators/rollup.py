"""Snapshot roll-ups and last-row selection over metric tables.

"Latest row per key" is written as ``max(struct(order..., payload...))`` in a
grouped aggregation rather than a ``row_number`` window: the aggregation is
partial on the map side, so a hot key (one carrier can hold a large share of
the rows) is reduced before the shuffle and no partition is sorted whole.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import pct_one_decimal
from fleetpulse.schemas import (
    LEVEL_CARRIER, LEVEL_ROUTE, METRIC_COLUMNS, METRIC_KEY, STATE_MOVING,
)


def snapshot_metrics(obs: DataFrame) -> DataFrame:
    """Roll observations up per delivered snapshot at two levels.

    Carrier level: one row per (ingest_key, snapshot_ts, carrier_id), route
    null. Route level: one row per (ingest_key, snapshot_ts, carrier_id,
    route), both directions pooled, ``''`` being a route. ``total`` counts
    rows (a repeated plate counts twice), ``moving`` the rows in state
    moving. Grouping by ingest_key keeps two deliveries of one snapshot
    apart. Both levels come from one grouping-sets aggregation (one scan, one
    shuffle, partial aggregation on the map side).
    """
    keys = ["ingest_key", "snapshot_ts", "carrier_id"]
    grouped = obs.groupingSets([keys, keys + ["route"]], *keys, "route").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("state") == STATE_MOVING).alias("moving"),
        F.grouping("route").alias("_route_rolled"),
    )
    level = F.when(F.col("_route_rolled") == 1, F.lit(LEVEL_CARRIER)).otherwise(F.lit(LEVEL_ROUTE))
    return derive_ratios(grouped.withColumn("level", level)).select(*METRIC_COLUMNS)


def carrier_metrics(obs: DataFrame) -> DataFrame:
    """Carrier-level rows of ``snapshot_metrics``."""
    return filter_level(snapshot_metrics(obs), LEVEL_CARRIER)


def route_metrics(obs: DataFrame) -> DataFrame:
    """Carrier-route rows of ``snapshot_metrics``."""
    return filter_level(snapshot_metrics(obs), LEVEL_ROUTE)


def union_levels(carrier_rows: DataFrame, route_rows: DataFrame) -> DataFrame:
    """Bag union of the two roll-up levels, aligned by column name."""
    return carrier_rows.select(*METRIC_COLUMNS).unionByName(route_rows.select(*METRIC_COLUMNS))


def derive_ratios(counts: DataFrame) -> DataFrame:
    """Adds not_moving = total - moving and pct_moving with one decimal."""
    return counts.withColumns({
        "not_moving": F.col("total") - F.col("moving"),
        "pct_moving": pct_one_decimal(F.col("moving"), F.col("total")),
    })


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per ``keys``, the row that is greatest by ``order`` (then by payload).

    Null keys compare equal. The result keeps ``df``'s columns and order.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload]) \
        .select(*df.columns)


def dedup_metrics(metrics: DataFrame) -> DataFrame:
    """One row per metric key (snapshot_ts, carrier_id, level, route).

    The last-written version wins: the greatest ingest_key. Exact repeats
    collapse; null routes compare equal; values are not changed.
    """
    return latest_by(metrics.select(*METRIC_COLUMNS), METRIC_KEY, ["ingest_key"])


def filter_level(metrics: DataFrame, level: str) -> DataFrame:
    """Rows of one roll-up level (``carrier`` or ``route``)."""
    return metrics.where(F.col("level") == F.lit(level))


def latest_per_carrier(metrics: DataFrame) -> DataFrame:
    """Newest carrier-level row of each carrier; carriers may differ in snapshot."""
    return latest_by(filter_level(metrics, LEVEL_CARRIER), ["carrier_id"], ["snapshot_ts", "ingest_key"])


def latest_per_route(metrics: DataFrame) -> DataFrame:
    """Newest route-level row per route value alone.

    A route reported by several carriers keeps one row, the greatest
    (snapshot_ts, carrier_id); rows are not summed across carriers.
    """
    return latest_by(filter_level(metrics, LEVEL_ROUTE), ["route"], ["snapshot_ts", "carrier_id", "ingest_key"])


def union_metrics(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union of stored and new metric rows, aligned by name."""
    return stored.select(*METRIC_COLUMNS).unionByName(new.select(*METRIC_COLUMNS))


def upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new metric rows into stored ones, last-written row per key."""
    return dedup_metrics(union_metrics(stored, new))

