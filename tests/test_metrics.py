"""Roll-ups, latest-row picks and dashboard views on the small fleet."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import dashboard as views
from fleetpulse.operators.rollup import dedup_metrics, latest_per_route, snapshot_metrics
from tests.builders import SMALL_FLEET, observations

AS_OF = "2024-03-01 08:05:59"


@pytest.fixture(scope="module")
def obs(spark):
    return observations(spark, SMALL_FLEET)


@pytest.fixture(scope="module")
def metrics(obs):
    return snapshot_metrics(obs).cache()


@pytest.fixture(scope="module")
def names(spark):
    # Invented carrier names; carrier 2 has none and carrier 3 a null one.
    return spark.createDataFrame([(1, "North Line"), (3, None)], "carrier_id bigint, name string")


def test_rollup_rows(metrics):
    assert metrics.count() == 11
    at8 = {(r.level, r.carrier_id, r.route): (r.total, r.moving, r.not_moving, r.pct_moving)
           for r in metrics.where(F.hour("snapshot_ts") == 8).collect()}
    assert at8 == {
        ("carrier", 1, None): (3, 1, 2, 33.3), ("carrier", 2, None): (2, 1, 1, 50.0),
        ("route", 1, "A"): (2, 0, 2, 0.0), ("route", 1, "B"): (1, 1, 0, 100.0), ("route", 2, "B"): (2, 1, 1, 50.0),
    }


def test_rollup_laws(metrics):
    rows = metrics.collect()
    assert all(r.moving + r.not_moving == r.total for r in rows)
    carrier = {(r.ingest_key, r.carrier_id): (r.total, r.moving) for r in rows if r.level == "carrier"}
    sums = {}
    for r in rows:
        if r.level == "route":
            t, m = sums.get((r.ingest_key, r.carrier_id), (0, 0))
            sums[(r.ingest_key, r.carrier_id)] = (t + r.total, m + r.moving)
    assert sums == carrier


def test_fleet_kpis(metrics):
    r = views.fleet_kpis(metrics, AS_OF).collect()
    assert [(x.total, x.moving, x.not_moving, x.carriers, round(x.pct_moving, 6)) for x in r] == [(5, 2, 3, 2, 40.0)]
    assert views.fleet_kpis(metrics, "2030-01-01 00:00:00").count() == 0


def test_hourly_heatmap(metrics, names):
    got = {(r.carrier_id, r.hour): r.pct_moving_mean for r in views.hourly_heatmap(metrics, names).collect()}
    assert got == {(1, 6): 100.0, (1, 7): 100.0, (1, 8): 33.3, (2, 7): 0.0, (2, 8): 50.0}


def test_mean_moving_strict_lookback(metrics):
    got = {r.carrier_id: r.mean_moving for r in views.mean_moving(metrics, AS_OF).collect()}
    assert got == {1: 1.0, 2: 0.5}


def test_data_staleness(metrics):
    r = views.data_staleness(metrics, AS_OF).collect()[0]
    assert r.minutes_old == 5 and r.newest_ts == datetime(2024, 3, 1, 8, 0)
    assert views.data_staleness(metrics, "2024-03-01 07:59:30").collect()[0].minutes_old == 0


def test_shared_route_goes_to_greatest_carrier(metrics):
    got = {r.route: r.carrier_id for r in latest_per_route(metrics).collect()}
    assert got == {"A": 1, "B": 2}


def test_top_routes_by_activity_filters_before_latest(metrics, names):
    rows = views.top_routes_by_activity(metrics, names, AS_OF, min_fleet=2).collect()
    assert [(r.route, r.pct_moving, r.rank) for r in rows] == [("B", 50.0, 1), ("A", 0.0, 2)]


def test_labels(metrics, names):
    board = {r.carrier_id: r.label for r in views.carrier_board(metrics, names, AS_OF).collect()}
    assert board == {1: "1 - North Line", 2: "2 - Unknown"}
    routes = {r.route: r.carrier_label for r in views.route_board(metrics, names, AS_OF).collect()}
    assert routes == {"A": "North Line", "B": "Op 2"}


def test_empty_selection_keeps_everything(metrics):
    assert views.filter_carriers(metrics, []).count() == metrics.count()
    assert views.filter_carriers(metrics, [2]).count() == 4


def test_dedup_keeps_last_write_and_collapses_repeats(spark):
    rows = [
        (datetime(2024, 3, 1, 8), 1, "route", None, 3, 1, 2, 33.3, "a"),
        (datetime(2024, 3, 1, 8), 1, "route", None, 3, 1, 2, 33.3, "a"),
        (datetime(2024, 3, 1, 8), 1, "route", None, 4, 4, 0, 100.0, "b"),
        (datetime(2024, 3, 1, 8), 1, "carrier", None, 5, 0, 5, 0.0, "a"),
        (datetime(2024, 3, 1, 8), 1, "route", "", 1, 0, 1, 0.0, "a"),
    ]
    from fleetpulse.schemas import METRIC
    out = dedup_metrics(spark.createDataFrame(rows, METRIC)).collect()
    got = {(r.level, r.route, r.total, r.ingest_key) for r in out}
    assert got == {("carrier", None, 5, "a"), ("route", "", 1, "a"), ("route", None, 4, "b")}
    again = dedup_metrics(dedup_metrics(spark.createDataFrame(rows, METRIC)))
    assert again.count() == 3


def test_label_styles_and_inverse(spark, metrics, names):
    from fleetpulse.functions.labels import label_to_id
    ids = metrics.select("carrier_id").distinct()
    got = {r.carrier_id: r.label for r in views.label_carriers(ids, names, "long").collect()}
    assert got == {1: "North Line", 2: "Carrier 2"}
    back = views.label_carriers(ids, names).select(label_to_id(F.col("label")).alias("id"), "carrier_id").collect()
    assert all(r.id == r.carrier_id for r in back)


def test_level_helpers(obs):
    from fleetpulse.operators.rollup import carrier_metrics, route_metrics, union_levels
    assert union_levels(carrier_metrics(obs), route_metrics(obs)).count() == 11


def test_store_coverage_text_and_empty_detail(spark, obs, metrics):
    from fleetpulse.operators.audit import store_coverage
    r = store_coverage(obs, metrics).collect()[0]
    assert (r.detail_rows, r.metric_rows, r.span_hours, r.span_text) == (8, 11, 70 / 60, "1.2h of 7 days")
    empty = store_coverage(obs.limit(0), metrics).collect()[0]
    assert (empty.detail_rows, empty.span_hours, empty.span_text) == (0, None, None)


def test_map_sample_takes_all_or_exactly_n_without_repeats(spark):
    from datetime import timedelta
    base = datetime(2024, 3, 1, 8, 0)
    rows = [(base - timedelta(minutes=m % 20), f"V{i}", 1 + i % 3, "A", "moving", "k", i) for i, m in enumerate(range(40))]
    detail = observations(spark, rows)
    names = spark.createDataFrame([], "carrier_id bigint, name string")
    recent = views.recent_positions(detail, "2024-03-01 08:00:00").count()
    small = views.position_map(detail, names, "2024-03-01 08:00:00", n=recent + 5).collect()
    assert len(small) == recent
    picked = views.position_map(detail, names, "2024-03-01 08:00:00", n=5).collect()
    assert len(picked) == 5 and len({(r.ingest_key, r.pos) for r in picked}) == 5
    again = views.position_map(detail, names, "2024-03-01 08:00:00", n=5).collect()
    assert {r.pos for r in again} == {r.pos for r in picked}
    other = views.position_map(detail, names, "2024-03-01 08:00:00", n=5, seed=7).collect()
    assert {r.pos for r in other} != {r.pos for r in picked}
    assert all(r.color == "#2ecc71" and r.carrier_name.startswith("Carrier ") for r in picked)


def test_no_gaps_over_a_clock_change(spark):
    from fleetpulse.operators.audit import capture_gaps
    # Clocks in Santiago change on 2024-04-07 and 2024-09-08; naive times don't.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        for day in ("2024-04-06", "2024-04-07", "2024-09-07", "2024-09-08"):
            steps = f"SELECT timestamp_ntz'{day} 20:00:00' - interval '20' hour + make_dt_interval(0, 0, 10 * id) AS snapshot_ts FROM range(288)"
            assert capture_gaps(spark.sql(steps)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_plain_decimal_carrier_keys_match(spark, scratch):
    from fleetpulse.sources.tables import read_carrier_names
    rows = [("7", "A"), ("07", "B"), (" 7", "C"), ("7.0", "D"), ("x", "E"), ("-3", "F"), ("12", None)]
    spark.createDataFrame(rows, "carrier_key string, name string").write.parquet(f"{scratch}/carrier_names.parquet")
    assert {tuple(r) for r in read_carrier_names(spark, scratch).collect()} == {(7, "A"), (-3, "F"), (12, None)}
