"""Position-string parsing: wire-format edge cases and the quarantine law."""

import re

import pytest

from fleetpulse.operators.parsing import classify_positions, parse_positions, rejected_positions
from fleetpulse.operators.audit import envelope_audit
from fleetpulse.operators.tracks import reported_points
from fleetpulse.sources.tables import read_envelopes
from tests.builders import block, blocks, envelopes

# (position string, expected reason or None, state, current, max, min, avg, age, carrier, route)
CASES = [
    (blocks("0", "12", "0", "0"), None, "moving", 0.0, 12.0, 0.0, 3.0, 2.0, 7, "R1"),
    (blocks("5", "0", "0", "0"), None, "dwelling", 5.0, 5.0, 0.0, 1.2, 2.0, 7, "R1"),
    (blocks("0", "0", "0", "0"), None, "stopped", 0.0, 0.0, 0.0, 0.0, 2.0, 7, "R1"),
    (blocks("5.1"), None, "moving", 5.1, 5.1, 5.1, 5.1, 2.0, 7, "R1"),
    (blocks("", "8", "abc", "2"), None, "moving", 8.0, 8.0, 2.0, 5.0, 2.0, 7, "R1"),
    (blocks("", "", "", ""), "no_speed", None, None, None, None, None, None, None, None),
    (blocks("0", "0", "0", "0", "50"), None, "stopped", 0.0, 0.0, 0.0, 0.0, 2.0, 7, "R1"),
    (";".join(block().split(";")[:11]), "short", None, None, None, None, None, None, None, None),
    (blocks("0") + ";01-03-2024 07:58:00;AA01;1;2;9", None, "moving", 0.0, 9.0, 0.0, 4.5, 2.0, 7, "R1"),
    (block(t="01-03-2024 07:50:00"), None, "moving", 9.0, 9.0, 9.0, 9.0, 10.0, 7, "R1"),
    (block(t="01-03-2024 07:49:59"), "stale", None, None, None, None, None, None, None, None),
    (block(t="01-03-2024 08:03:00"), None, "moving", 9.0, 9.0, 9.0, 9.0, -3.0, 7, "R1"),
    (block(t="2024-03-01 07:58:00"), "bad_gps_time", None, None, None, None, None, None, None, None),
    (block(t="1-3-2024 7:58:0"), None, "moving", 9.0, 9.0, 9.0, 9.0, 2.0, 7, "R1"),
    (block(carrier="7.9"), None, "moving", 9.0, 9.0, 9.0, 9.0, 2.0, 7, "R1"),
    (block(carrier="-3.5"), None, "moving", 9.0, 9.0, 9.0, 9.0, 2.0, -3, "R1"),
    (block(carrier=""), "bad_carrier", None, None, None, None, None, None, None, None),
    (block(lat=""), "bad_position", None, None, None, None, None, None, None, None),
    (block(route=""), None, "moving", 9.0, 9.0, 9.0, 9.0, 2.0, 7, ""),
    (blocks("-1"), None, "stopped", -1.0, -1.0, -1.0, -1.0, 2.0, 7, "R1"),
    (blocks("0.7", "0"), None, "dwelling", 0.7, 0.7, 0.0, 0.3, 2.0, 7, "R1"),
    (block() + ";", None, "moving", 9.0, 9.0, 9.0, 9.0, 2.0, 7, "R1"),
    ("", "short", None, None, None, None, None, None, None, None),
    (blocks("nan", "3"), None, "dwelling", 3.0, 3.0, 3.0, 3.0, 2.0, 7, "R1"),
    (block(carrier="inf"), "bad_carrier", None, None, None, None, None, None, None, None),
    (blocks("5d", "1"), None, "dwelling", 1.0, 1.0, 1.0, 1.0, 2.0, 7, "R1"),
    (blocks("1e999", "2"), None, "dwelling", 2.0, 2.0, 2.0, 2.0, 2.0, 7, "R1"),
    (blocks(" 12.5 ", "12,5"), None, "moving", 12.5, 12.5, 12.5, 12.5, 2.0, 7, "R1"),
    (blocks("0.15", "0.1", "0.2"), None, "dwelling", 0.15, 0.2, 0.1, 0.1, 2.0, 7, "R1"),
    (block(t="01-03-2024 07:58:60"), "bad_gps_time", None, None, None, None, None, None, None, None),
    (block(t="31-02-2024 07:58:00"), "bad_gps_time", None, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    env = envelopes(spark, [("k1", "20240301080000", [c[0] for c in CASES], None)])
    return {r["pos"]: r for r in classify_positions(env).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_wire_case(classified, i):
    raw, reason, state, cur, mx, mn, avg, age, carrier, route = CASES[i]
    row = classified[i]
    assert row["reason"] == reason
    if reason is None:
        got = (row["state"], row["speed_current"], row["speed_max"], row["speed_min"], row["speed_avg"],
               row["age_min"], row["carrier_id"], row["route"])
        assert got == (state, cur, mx, mn, avg, age, carrier, route)


def test_envelopes_without_capture_time_or_list_yield_nothing(spark):
    env = envelopes(spark, [
        ("a", "2024030108000x", [block()], None),
        ("b", None, [block()], None),
        ("c", "20240301080000", None, None),
        ("d", "20241301080000", [block()], None),
        ("e", "20240301080000", [], None),
    ])
    assert parse_positions(env).count() == 0
    assert rejected_positions(env).count() == 0


def test_quarantine_law(spark):
    """Rejected strings plus observations are exactly the strings of envelopes whose capture time parses."""
    strings = [c[0] for c in CASES] + [None, block(), block()]
    env = envelopes(spark, [("k1", "20240301080000", strings, None), ("k2", "bad", strings, None)])
    kept = parse_positions(env).select("ingest_key", "pos").collect()
    dropped = rejected_positions(env).select("ingest_key", "pos").collect()
    assert len(kept) + len(dropped) == len(strings)
    assert {tuple(r) for r in kept}.isdisjoint({tuple(r) for r in dropped})
    assert all(r[0] == "k1" for r in kept + dropped)


def test_envelope_audit_counts_and_redelivery(spark):
    from datetime import datetime
    landed = datetime(2024, 3, 1, 9, 30, 30)
    env = envelopes(spark, [
        ("k1", "20240301080000", [block(), ""], landed),
        ("k2", "20240301080000", [block(), ""], landed),
        ("k3", "20240301080000", [block()], landed),
        ("k4", None, [block()], landed),
        ("k5", "20240301080000", None, landed),
        ("k6", "20240301080000", None, landed),
    ])
    rows = {r["ingest_key"]: r for r in envelope_audit(env, classify_positions(env)).collect()}
    assert (rows["k1"]["accepted"], rows["k1"]["rejected"], rows["k1"]["redelivery"]) == (1, 1, False)
    assert rows["k2"]["redelivery"] is True
    assert rows["k3"]["redelivery"] is False
    assert (rows["k4"]["valid"], rows["k4"]["rejected"], rows["k4"]["late_min"]) == (False, 1, None)
    assert rows["k5"]["n_strings"] == 0 and rows["k6"]["redelivery"] is True
    assert rows["k1"]["late_min"] == 90


def test_stored_envelopes_are_read_row_by_row(spark, scratch, capsys):
    # A batch of some thousand envelopes would hold gigabytes of text.
    envelopes(spark, [("k1", "20240301080000", [block()], None)]).write.parquet(f"{scratch}/feed_envelopes.parquet")
    stored = read_envelopes(spark, scratch)
    stored.explain("formatted")
    assert "Batched: false" in capsys.readouterr().out
    assert [r.posiciones for r in stored.collect()] == [[block()]]


def test_stored_envelopes_are_dealt_out_before_parsing(spark, scratch, capsys):
    # Spark can't split the single part of a file among tasks.
    envelopes(spark, [("k1", "20240301080000", [block()], None)]).write.parquet(f"{scratch}/feed_envelopes.parquet")
    parsed = parse_positions(read_envelopes(spark, scratch))
    parsed.explain()
    assert "hashpartitioning(ingest_key" in capsys.readouterr().out
    assert parsed.count() == 1


def test_envelopes_are_read_in_small_pieces(spark, scratch):
    envelopes(spark, [("k1", "20240301080000", [block()], None)]).write.parquet(f"{scratch}/feed_envelopes.parquet")
    # Pieces of no bytes can't be read. A reader that takes a whole column at once ignores their size.
    spark.conf.set("parquet.read.allocation.size", "0")
    try:
        with pytest.raises(Exception, match="by zero"):
            read_envelopes(spark, scratch).collect()
    finally:
        spark.conf.unset("parquet.read.allocation.size")
    assert read_envelopes(spark, scratch).count() == 1


@pytest.mark.parametrize("job", [parse_positions, lambda env: reported_points(classify_positions(env))])
def test_the_jvm_compiles_the_generated_code(spark, capsys, job):
    # HotSpot interprets methods over 8,000 bytes for good, which makes parsing several times slower.
    job(envelopes(spark, [("k1", "20240301080000", [block()], None)])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
