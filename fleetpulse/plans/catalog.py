"""Carrier name inference and route catalog upkeep."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import carriers as carrier_ops
from fleetpulse.plans import inputs
from fleetpulse.sources.stores import work_dir
from fleetpulse.sources.writers import write_carriers_json
from fleetpulse.sources.tables import read_carriers_json


def clean_route_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One company name per stripped route code."""
    return carrier_ops.clean_route_catalog(inputs.catalog(spark, tables_dir))


def route_catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route codes listed with different company names."""
    return carrier_ops.route_catalog_conflicts(inputs.catalog(spark, tables_dir))


def catalog_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed carrier routes matched to the catalog."""
    return carrier_ops.catalog_matches(inputs.detail(spark, tables_dir), inputs.catalog(spark, tables_dir))


def unmatched_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed routes the catalog does not know."""
    return carrier_ops.unmatched_routes(inputs.detail(spark, tables_dir), inputs.catalog(spark, tables_dir))


def inferred_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_ops.infer_carrier_names(inputs.detail(spark, tables_dir), inputs.catalog(spark, tables_dir))


def infer_carrier_names(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Builds the carrier name dimension by catalog voting.

    The dimension is written as one UTF-8 JSON object from id to name,
    replacing the old one at ``output_path`` (default: a new folder under the
    checkpoint folder), and read back from there.
    """
    path = output_path or work_dir(spark, "carrier_names")
    write_carriers_json(inferred_names(spark, tables_dir), path)
    return read_carriers_json(spark, path)


def carrier_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows per carrier with its inferred name."""
    rows = inputs.detail(spark, tables_dir)
    pairs = carrier_ops.carrier_routes(rows)
    names = carrier_ops.infer_carrier_names(rows, inputs.catalog(spark, tables_dir), pairs)
    return carrier_ops.carrier_record_counts(rows, names, pairs)


def carrier_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers whose stored display name differs from the inferred one."""
    return carrier_ops.carrier_name_drift(inferred_names(spark, tables_dir), inputs.carriers(spark, tables_dir))

