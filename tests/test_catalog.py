"""Catalog cleaning and carrier name voting."""

from datetime import datetime

from fleetpulse.operators.carriers import (
    carrier_name_drift, clean_route_catalog, infer_carrier_names, route_catalog_conflicts,
)
from fleetpulse.schemas import ROUTE_CATALOG
from tests.builders import SMALL_FLEET, observations


def _catalog(spark):
    # Invented catalog rows: spaced, repeated, lower-case and null codes, blank and null names.
    return spark.createDataFrame([
        (1, "A", "North"), (2, " B ", "South"), (3, "B", "East"), (4, "C", "East"),
        (5, None, "West"), (6, "D", None), (7, "\tE ", ""), (8, "b", "Lower"),
    ], ROUTE_CATALOG)


def test_clean_catalog(spark):
    got = {r.code: (r.name, r.row_no) for r in clean_route_catalog(_catalog(spark)).collect()}
    assert got == {"A": ("North", 1), "B": ("East", 3), "C": ("East", 4), "E": ("", 7), "b": ("Lower", 8)}


def test_conflicts(spark):
    got = [(r.code, r.names, r.winner) for r in route_catalog_conflicts(_catalog(spark)).collect()]
    assert got == [("B", 2, "East")]


def test_voting(spark):
    fleet = SMALL_FLEET + [(datetime(2024, 3, 1, 8), "V9", 3, "Z", "moving")]
    got = {r.carrier_id: r.name for r in infer_carrier_names(observations(spark, fleet), _catalog(spark)).collect()}
    assert got == {1: "North", 2: "East", 3: "Carrier 3"}


def test_without_catalog_every_carrier_gets_placeholder(spark):
    got = {r.carrier_id: r.name for r in infer_carrier_names(observations(spark, SMALL_FLEET)).collect()}
    assert got == {1: "Carrier 1", 2: "Carrier 2"}


def test_name_drift(spark):
    stored = spark.createDataFrame([(1, "North"), (2, "east"), (4, None), (5, None)], "carrier_id bigint, name string")
    inferred = spark.createDataFrame([(1, "North"), (2, "East"), (3, "Carrier 3"), (4, "X")],
                                     "carrier_id bigint, name string")
    got = sorted(tuple(r) for r in carrier_name_drift(inferred, stored).collect())
    assert got == [(2, "east", "East"), (3, None, "Carrier 3"), (4, None, "X")]


def test_catalog_from_csv(spark, scratch):
    from fleetpulse.sources.tables import read_route_catalog_file
    path = f"{scratch}/catalog.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("row_no,SERVICIO_DECO,CLI_DSC\n1,007,Norte\n2, 007 ,Sur\n")
    got = {r.code: r.name for r in clean_route_catalog(read_route_catalog_file(spark, path)).collect()}
    assert got == {"007": "Sur"}
