"""Every dashboard dataset under one shared filter."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators import dashboard as views
from fleetpulse.plans import ingest, inputs
from fleetpulse.plans.inputs import DASHBOARD_AS_OF, MAP_AS_OF
from fleetpulse.sources.stores import saved, work_dir

PUBLISHED = "view string, carrier_id bigint, route string, snapshot_ts timestamp_ntz, hour int, rank int, label string, " \
    "carriers bigint, total bigint, moving bigint, not_moving bigint, pct_moving double"


def dashboard_datasets(metrics: DataFrame, detail: DataFrame, carriers: DataFrame, as_of,
                       hours: float = 24, carrier_ids=(), map_as_of=None) -> dict[str, DataFrame]:
    """Named dashboard datasets: staleness and the selector ignore the carrier
    selection, the map ignores look-back and selection, the rest share it."""
    return {
        "data_staleness": views.data_staleness(metrics, as_of),
        "available_carriers": views.available_carriers(metrics, carriers, as_of, hours),
        "fleet_kpis": views.fleet_kpis(metrics, as_of, hours, carrier_ids),
        "activity_series": views.activity_series(metrics, carriers, as_of, hours, carrier_ids),
        "fleet_composition": views.fleet_composition(metrics, carriers, as_of, hours, carrier_ids),
        "hourly_heatmap": views.hourly_heatmap(views.dashboard_filter(metrics, as_of, hours, carrier_ids),
                                               carriers),
        "top_routes_by_fleet": views.top_routes_by_fleet(metrics, carriers, as_of, hours, carrier_ids),
        "top_routes_by_activity": views.top_routes_by_activity(metrics, carriers, as_of, hours, carrier_ids),
        "carrier_board": views.carrier_board(metrics, carriers, as_of, hours, carrier_ids),
        "route_board": views.route_board(metrics, carriers, as_of, hours, carrier_ids),
        "position_map": views.position_map(detail, carriers, map_as_of or as_of),
    }


def dashboard_views(spark: SparkSession, tables_dir: str, as_of=DASHBOARD_AS_OF, hours: float = 24,
                    carrier_ids=(), map_as_of=MAP_AS_OF) -> DataFrame:
    """All dashboard datasets as one long table: (view, row) with each row as JSON.

    Ten views read the metric history, so its clean-up to one row per key is stored first.
    """
    sets = dashboard_datasets(saved(inputs.history(spark, tables_dir), "history"), inputs.detail(spark, tables_dir),
                              inputs.carriers(spark, tables_dir), as_of, hours, carrier_ids, map_as_of)
    parts = [df.select(F.lit(name).alias("view"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in sets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_dashboard(spark: SparkSession, tables_dir: str, as_of=MAP_AS_OF, hours: float = 24,
                      work: str | None = None) -> DataFrame:
    """Stores detail, metrics and carrier names, then publishes every board, ranking and chart from them.

    One row per row of each view, under common columns; those a view lacks are null.
    Boards and rankings read the stored newest rows alone; the series and the heatmap
    read the look-back's dates of the metric table, once for both.
    """
    _, metrics, names = ingest.store_outputs(spark, tables_dir, work or work_dir(spark, "dashboard"))
    recent = saved(metrics.since(datetime.fromisoformat(str(as_of)) - timedelta(hours=hours)), "look-back")
    newest = metrics.boards.read()
    # The boards have one row per carrier or route, few enough to number in one task.
    board = F.row_number().over(Window.orderBy(F.desc("total"), "snapshot_ts", "carrier_id", "route"))
    carriers = views.carrier_board(newest, names, as_of, hours).withColumn("route", F.lit(None).cast("string"))
    sets = {
        "kpis": views.fleet_kpis(newest, as_of, hours),
        "carriers": carriers.withColumn("rank", board),
        "routes": views.route_board(newest, names, as_of, hours).withColumn("rank", board),
        "top_fleet": views.top_routes_by_fleet(newest, names, as_of, hours),
        "top_activity": views.top_routes_by_activity(newest, names, as_of, hours),
        "series": views.activity_series(recent, names, as_of, hours),
        "heatmap": views.hourly_heatmap(recent, names).withColumnRenamed("pct_moving_mean", "pct_moving"),
    }
    published = spark.createDataFrame([], PUBLISHED)
    for name, rows in sets.items():
        rows = rows.withColumnRenamed("carrier_label", "label").withColumn("view", F.lit(name))
        published = published.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in published.schema if f.name in rows.columns]),
                                          allowMissingColumns=True)
    return published
