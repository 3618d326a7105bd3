"""Plan checks: no Python evaluation, pruned scans, no single-partition windows."""

from fleetpulse.plans import detail, feed, history, inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for df in (feed.parse_positions(spark, sf001), detail.rolling_activity(spark, sf001),
               history.carrier_board(spark, sf001), feed.envelope_audit(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_history_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(history.mean_moving(spark, sf001))
    assert "ReadSchema: struct<snapshot_ts:timestamp_ntz,carrier_id:bigint,level:string,route:string," in plan
    assert "pct_moving" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_parse_is_one_narrow_stage(spark, sf001):
    plan = _plan(inputs.observations(spark, sf001).where("carrier_id = 1"))
    # At most the rebalance of a small input; no aggregation or join.
    assert "HashAggregate" not in plan and "Join" not in plan


def test_ordered_scans_do_not_use_a_single_partition(spark, sf001):
    for df in (feed.late_envelopes(spark, sf001), feed.capture_gaps(spark, sf001)):
        assert "SinglePartition" not in _plan(df) or "BroadcastExchange" in _plan(df)


def test_dimension_joins_are_broadcast_by_size(spark, sf001):
    from fleetpulse.plans import catalog
    for df in (history.carrier_board(spark, sf001), catalog.catalog_matches(spark, sf001)):
        df.collect()  # the adaptive plan is final after a run
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_upsert_reads_only_touched_dates(spark, scratch):
    from datetime import date
    from fleetpulse.operators.rollup import snapshot_metrics
    from fleetpulse.sources.stores import MetricStore
    from tests.builders import SMALL_FLEET, observations, ts
    store = MetricStore(spark, f"{scratch}/metrics")
    other = [(ts("2024-03-05 08:00:00"), "V1", 1, "A", "moving", "k-other", 0)]
    store.load(snapshot_metrics(observations(spark, SMALL_FLEET + other)))
    files = store.read_slots([(date(2024, 3, 5),)]).inputFiles()
    assert files and all("snapshot_date=2024-03-05" in f for f in files)


def test_trailing_hour_reads_only_its_hours(spark, sf001):
    from fleetpulse.plans import detail
    from fleetpulse.plans.landing import detail_store
    store = detail_store(spark, sf001)
    for df in (detail.window_activity(spark, sf001), detail.vehicle_activity(spark, sf001)):
        hours = {f.split("snapshot_date=")[1].rsplit("/", 1)[0] for f in df.inputFiles()}
        assert 1 <= len(hours) <= 2 < len(store.slots()) and "posiciones" not in _plan(df)
