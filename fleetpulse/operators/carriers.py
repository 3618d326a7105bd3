"""Carrier dimension upkeep: labels, the route catalog and name inference.

Carrier names are inferred by voting: each distinct (carrier, route) pair
seen in the detail table is one vote for the company the official catalog
lists for that route. Everything after the first aggregation works on
distinct pairs, a small table whatever the traffic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.labels import LONG_PREFIX, label_id_name, label_long, label_short
from fleetpulse.operators.rollup import latest_by

# Outer white space of any kind (spaces, tabs, Unicode spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_text(value: Column) -> Column:
    """Removes outer white space of any kind; case is kept."""
    return F.regexp_replace(value, _OUTER_SPACE, "")


def carrier_labels(carriers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every carrier in the dimension or the metric history, with its three labels."""
    ids = carriers.select("carrier_id").unionByName(metrics.select("carrier_id")).distinct()
    named = ids.join(carriers.select("carrier_id", "name"), "carrier_id", "left")
    cid, name = F.col("carrier_id"), F.col("name")
    return named.select(
        "carrier_id", "name",
        label_id_name(cid, name).alias("label_id_name"),
        label_short(cid, name).alias("label_short"),
        label_long(cid, name).alias("label_long"),
    ).orderBy("carrier_id")


def _valid_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("servicio_deco").isNotNull() & F.col("cli_dsc").isNotNull()).select(
        strip_text(F.col("servicio_deco")).alias("code"), F.col("cli_dsc").alias("name"), "row_no")


def clean_route_catalog(catalog: DataFrame) -> DataFrame:
    """One company name per stripped route code; the later workbook row wins.

    Rows with a null code or name are ignored; blank names are kept.
    """
    return latest_by(_valid_catalog(catalog), ["code"], ["row_no"]).select("code", "name", "row_no")


def route_catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Codes listed with two or more distinct names, and the name that wins."""
    rows = _valid_catalog(catalog)
    return rows.groupBy("code").agg(
        F.count_distinct("name").alias("names"),
        F.max(F.struct("row_no", "name")).getField("name").alias("winner"),
    ).where(F.col("names") >= 2)


def carrier_routes(detail: DataFrame) -> DataFrame:
    """Distinct (carrier_id, route) pairs, route verbatim, with where each first
    appeared (smallest ingest_key, then pos) and its row count."""
    return detail.groupBy("carrier_id", "route").agg(
        F.min(F.struct("ingest_key", "pos")).alias("_first"),
        F.count(F.lit(1)).alias("records"),
    ).select("carrier_id", "route", F.col("_first.ingest_key").alias("first_ingest_key"),
             F.col("_first.pos").alias("first_pos"), "records")


def feed_cardinality(detail: DataFrame) -> DataFrame:
    """Exact numbers of distinct carriers and of distinct routes ('' included)."""
    return detail.agg(F.count_distinct("carrier_id").alias("carriers"),
                      F.count_distinct("route").alias("routes"))


def catalog_matches(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed (carrier, route) pairs whose stripped route is a catalog code."""
    pairs = detail.select("carrier_id", "route").distinct()
    clean = clean_route_catalog(catalog)
    return pairs.join(clean, strip_text(pairs["route"]) == clean["code"], "inner") \
        .select("carrier_id", "route", "code", "name")


def unmatched_routes(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed routes the catalog does not know: carriers reporting each and its rows."""
    per_pair = detail.groupBy("route", "carrier_id").agg(F.count(F.lit(1)).alias("n"))
    per_route = per_pair.groupBy("route").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("n").alias("records"))
    clean = clean_route_catalog(catalog)
    return per_route.join(clean, strip_text(per_route["route"]) == clean["code"], "left_anti") \
        .select("route", "carriers", "records")


def vote_carrier_names(detail: DataFrame, catalog: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Winning catalog name per carrier that has at least one vote.

    One vote per distinct (carrier, route) pair; the most votes win; a tie
    goes to the name whose first vote comes from the earliest-appearing pair.
    ``pairs`` may pass ``carrier_routes(detail)`` computed once for reuse.
    """
    pairs = (pairs if pairs is not None else carrier_routes(detail)).select(
        "carrier_id", "route", F.struct("first_ingest_key", "first_pos").alias("first"))
    clean = clean_route_catalog(catalog)
    votes = pairs.join(clean, strip_text(pairs["route"]) == clean["code"], "inner") \
        .groupBy("carrier_id", "name").agg(F.count(F.lit(1)).alias("votes"), F.min("first").alias("first"))
    best = votes.groupBy("carrier_id").agg(
        F.min(F.struct((-F.col("votes")).alias("neg_votes"), "first", "name")).alias("_w"))
    return best.select("carrier_id", F.col("_w.name").alias("name"))


def infer_carrier_names(detail: DataFrame, catalog: DataFrame | None = None,
                        pairs: DataFrame | None = None) -> DataFrame:
    """The carrier dimension by voting: every carrier in the detail table gets a
    name, ``Carrier {id}`` when it has no vote or there is no catalog.

    Carriers, votes and first appearances all come from one carrier-route
    aggregate (``pairs``), so the detail table is read once.
    """
    pairs = pairs if pairs is not None else carrier_routes(detail)
    ids = pairs.select("carrier_id").distinct()
    if catalog is None:
        return ids.select("carrier_id", label_long(F.col("carrier_id"), F.lit(None).cast("string")).alias("name"))
    winners = vote_carrier_names(detail, catalog, pairs)
    named = ids.join(winners, "carrier_id", "left")
    return named.select("carrier_id", F.coalesce(
        F.col("name"), F.concat(F.lit(LONG_PREFIX), F.col("carrier_id").cast("string"))).alias("name"))


def carrier_record_counts(detail: DataFrame, names: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Observation rows per carrier with its inferred name, by carrier_id.

    With ``pairs`` (``carrier_routes(detail)``) the counts are summed from the
    carrier-route aggregate that the naming also uses.
    """
    if pairs is not None:
        counts = pairs.groupBy("carrier_id").agg(F.sum("records").alias("records"))
    else:
        counts = detail.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(names, "carrier_id", "left").select("carrier_id", "name", "records") \
        .orderBy("carrier_id")


def carrier_name_drift(inferred: DataFrame, stored: DataFrame) -> DataFrame:
    """Carriers whose stored display name differs from the inferred one.

    Names compare exactly (case, accents, spaces); a null differs from any text.
    """
    s = stored.select("carrier_id", F.col("name").alias("stored_name"))
    i = inferred.select("carrier_id", F.col("name").alias("inferred_name"))
    both = s.join(i, "carrier_id", "full_outer")
    return both.where(~F.col("stored_name").eqNullSafe(F.col("inferred_name"))) \
        .select("carrier_id", "stored_name", "inferred_name")
