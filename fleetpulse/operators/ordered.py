"""Scans in a global order without funnelling rows into one partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one
task. These helpers compute the same prefix aggregates as a parallel scan: cut
the order column's range at fixed bounds, aggregate each part, carry the running
value across the (few) parts, then finish inside each part.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import naive_literal

_AGGS = {"max": F.max, "sum": F.sum, "min": F.min}


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _bounds(df: DataFrame, order_col: str) -> list:
    """The least value of each range partition, at most one for each.

    Every range partitioning samples bounds of its own, so two of them may
    differ; values that are chosen once hold for all that is derived from them.
    """
    ranged = df.select(order_col).repartitionByRange(_partitions(df), order_col)
    firsts = ranged.groupBy(F.spark_partition_id().alias("part")).agg(F.min(order_col).alias("first"))
    return sorted(row["first"] for row in firsts.collect() if row["first"] is not None)


def _part_of(value: Column, bounds: list) -> Column:
    if not bounds:
        return F.lit(0)
    fixed = [naive_literal(b) if isinstance(b, datetime) else F.lit(b) for b in bounds]
    return F.size(F.filter(F.array(*fixed), lambda bound: bound <= value))


def prefix_aggregate(df: DataFrame, order_col: str, value_col: str, how: str = "max",
                     inclusive: bool = False, out: str = "prefix") -> DataFrame:
    """Adds ``out``: the ``how`` aggregate of ``value_col`` over rows ordered
    before this one by ``order_col`` (and this row too when ``inclusive``).

    ``order_col`` must be unique. Null when no row precedes.
    """
    agg = _AGGS[how]
    ranged = df.withColumn("_part", _part_of(F.col(order_col), _bounds(df, order_col)))
    frame_end = Window.currentRow if inclusive else -1
    local = ranged.withColumn(
        "_local", agg(value_col).over(
            Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)))
    # One row per part: a proven, small size for the broadcast.
    per_part = ranged.groupBy("_part").agg(agg(value_col).alias("_part_value"))
    carry = per_part.withColumn(
        "_carry", agg("_part_value").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", "_carry")
    joined = local.join(F.broadcast(carry), "_part")
    if how == "sum":
        value = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), None) \
            .otherwise(F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    elif how == "max":
        value = F.greatest("_local", "_carry")
    else:
        value = F.least("_local", "_carry")
    return joined.withColumn(out, value).drop("_part", "_local", "_carry")
