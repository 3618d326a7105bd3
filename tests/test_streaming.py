"""The streaming monitor ends in the same tables as the batch jobs, across a restart."""

import json
import os
from collections import Counter
from datetime import timedelta

import pytest
from fleetpulse.operators.parsing import parse_positions
from fleetpulse.operators.rollup import dedup_metrics, snapshot_metrics
from tests.builders import block, envelopes

# Invented envelopes: a redelivery (k3 repeats k2), a late one (k4), one
# with nothing valid (k5), one older than the retention (k6).
FEED = [
    ("feed/001.json", "20240301080000", [block(), block(plate="BB02", speed="0")]),
    ("feed/002.json", "20240301081000", [block(t="01-03-2024 08:08:00", plate="CC03")]),
    ("feed/003.json", "20240301081000", [block(t="01-03-2024 08:08:00", plate="CC03")]),
    ("feed/004.json", "20240301075000", [block(t="01-03-2024 07:45:00", plate="DD04", route="R2")]),
    ("feed/005.json", "20240301082000", ["", "x;y"]),
    ("feed/006.json", "20240220080000", [block(t="20-02-2024 07:58:00", plate="EE05")]),
]


def _land(root, rows):
    for key, fecha, strings in rows:
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            json.dump({"fecha_consulta": fecha, "posiciones": strings}, fh)
        landed = 1_710_000_000 + int(key[5:8])  # one after the other, as a stream reads them
        os.utime(path, (landed, landed))


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _batch(spark):
    return envelopes(spark, [(k, f, s, None) for k, f, s in FEED])


def test_landed_files_read_as_envelopes(spark, scratch):
    from fleetpulse.sources.tables import read_landed_envelopes
    landing = f"{scratch}/landing"
    _land(landing, FEED[:2] + [("feed/007.json", "20240301083000", [])])
    # A file that is not JSON at all, made up for the test.
    with open(os.path.join(landing, "feed", "008.json"), "w", encoding="utf-8") as fh:
        fh.write("<html>gateway timeout</html>")
    env = read_landed_envelopes(spark, landing)
    rows = {r.ingest_key: r for r in env.collect()}
    assert set(rows) == {"feed/001.json", "feed/002.json", "feed/007.json", "feed/008.json"}
    assert rows["feed/008.json"].fecha_consulta is None and rows["feed/001.json"].landed_at is not None
    assert parse_positions(env).count() == 3


def _plain_reports(spark, history):
    """One cycle after another over plain rows, as each capture arrives."""
    obs = [r for r in parse_positions(_batch(spark)).collect()]
    keys = {(r.snapshot_ts, r.carrier_id, r.level, r.route) for r in history.collect()}
    detail, out = [], set()
    for key in sorted({r.ingest_key for r in obs}):
        new = [r for r in obs if r.ingest_key == key]
        detail += new
        newest = max(r.snapshot_ts for r in detail)
        detail = [r for r in detail if r.snapshot_ts >= newest - timedelta(hours=168)]
        keys |= {(r.snapshot_ts, r.carrier_id, "carrier", None) for r in new}
        keys |= {(r.snapshot_ts, r.carrier_id, "route", r.route) for r in new}
        hour = [r for r in detail if r.snapshot_ts >= newest - timedelta(hours=1)]
        span = (newest - min(r.snapshot_ts for r in detail)).total_seconds() / 3600
        for carrier in {r.carrier_id for r in new + hour}:
            mine = [r for r in new if r.carrier_id == carrier]
            moving = sum(r.state == "moving" for r in mine)
            seen = {r.vehicle_id for r in hour if r.carrier_id == carrier}
            active = {r.vehicle_id for r in hour if r.carrier_id == carrier and r.state == "moving"}
            out.add((key, carrier, new[0].snapshot_ts, len(detail), len(keys), span, len(mine) or None, moving if mine else None,
                     round(100 * moving / len(mine), 1) if mine else None, len(seen) or None, len(active) if seen else None))
    return out
