"""Boards from the stored newest rows equal boards from the whole metric history."""

import random
from datetime import datetime, timedelta

from fleetpulse.operators import dashboard
from fleetpulse.operators.rollup import dedup_metrics, derive_ratios
from fleetpulse.plans.dashboard import dashboard_views
from fleetpulse.schemas import METRIC
from fleetpulse.sources.stores import MetricStore
from tests.builders import ts
from tests.test_streaming import _bag

START = datetime(2024, 3, 1)


def _metrics(spark, rows):
    """rows: (minute, carrier, route or None, total, moving, ingest_key)"""
    columns = "snapshot_ts timestamp_ntz, carrier_id long, level string, route string, total long, moving long, ingest_key string"
    full = [(START + timedelta(minutes=m), c, "carrier" if r is None else "route", r, n, k, key) for m, c, r, n, k, key in rows]
    return derive_ratios(spark.createDataFrame(full, columns))


def _boards(metrics, names, as_of, hours, carriers):
    for board in (dashboard.carrier_board, dashboard.route_board, dashboard.fleet_composition,
                  dashboard.top_routes_by_fleet, dashboard.top_routes_by_activity):
        rows = board(metrics, names, as_of, hours, carriers)
        yield board.__name__, _bag(rows, rows.columns)
    kpis = dashboard.fleet_kpis(metrics, as_of, hours, carriers)
    yield "fleet_kpis", _bag(kpis, kpis.columns)


def test_boards_read_only_the_newest_rows(spark, scratch):
    # Invented history: late rows, rewritten captures, routes that several carriers report and an empty route.
    rng = random.Random(2)
    rows = [(rng.randrange(0, 2000, 10), rng.randrange(1, 5), r, n := rng.randrange(1, 9), rng.randrange(n + 1), f"k{k:04}")
            for k in range(300) for r in [rng.choice([None, "", "A", "B", "C"])]]
    store = MetricStore(spark, f"{scratch}/metrics", boards=True)
    store.load(_metrics(spark, rows[:200]))
    for part in (rows[200:250], rows[250:], rows[250:]):  # the last one twice, as after a failure
        store.upsert(_metrics(spark, part))
    names = spark.createDataFrame([(1, "One"), (2, None)], "carrier_id long, name string")
    whole, newest = dedup_metrics(_metrics(spark, rows)), store.boards.read()
    assert newest.count() <= 2 * 4 * 5
    for as_of, hours, carriers in ((START + timedelta(minutes=2000), 3, ()), (START + timedelta(minutes=1500), 24, (2, 3))):
        assert dict(_boards(newest, names, as_of, hours, carriers)) == dict(_boards(whole, names, as_of, hours, carriers))


def test_a_rewritten_capture_gives_way_to_an_earlier_one(spark, scratch):
    store = MetricStore(spark, f"{scratch}/metrics", boards=True)
    store.load(_metrics(spark, [(0, 1, "A", 7, 1, "k1"), (10, 1, "A", 6, 2, "k2")]))
    store.upsert(_metrics(spark, [(10, 1, "A", 4, 3, "k3")]))
    assert {(r.ingest_key, r.total) for r in store.boards.read().collect()} == {("k1", 7), ("k3", 4)}


def test_dashboard_views_clean_the_history_once(spark, scratch):
    row = (ts("2025-03-04 05:00:00"), 1, "carrier", None, 6, 3, 3, 50.0, "k1")
    spark.createDataFrame([row], METRIC).write.parquet(f"{scratch}/metric_history.parquet")
    views = dashboard_views(spark, scratch)
    assert not any("metric_history.parquet" in path for path in views.inputFiles())
    assert {"data_staleness", "fleet_kpis", "carrier_board"} <= {r.view for r in views.collect()}
