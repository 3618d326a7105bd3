"""Readers of the input tables, each with a declared schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. A missing dataset reads as a typed empty DataFrame, so
a first run or an empty history never fails a job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fleetpulse.schemas import CARRIER_NAMES, ENVELOPE, ENVELOPE_BODY, METRIC, ROUTE_CATALOG

FEED_ENVELOPES = "feed_envelopes"
METRIC_HISTORY = "metric_history"
CARRIER_NAME_TABLE = "carrier_names"
ROUTE_CATALOG_TABLE = "route_catalog"
PLAIN_READS = {"parquet.hadoop.vectored.io.enabled": "false"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except AttributeError:
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except AnalysisException:
            return False


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Parquet with a declared schema; a missing path gives an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**options).parquet(path)


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed envelopes: ingest_key, fecha_consulta, posiciones, landed_at.

    An envelope is close to a megabyte of text, and Spark's vectorized reader holds
    4,096 rows of a file at a time. From here on the session therefore reads tables
    with lists or structs row by row; flat tables are read as before.

    The position strings of a whole file are often one column chunk of 100 MB and
    more. Parquet's vectored reads ask for one array of that size, which an executor
    can lack although enough memory is free; plain reads take it in small pieces.

    One file can hold a feed of many hours in a single part that Spark can't split,
    so the envelopes are dealt out again: parsing them is most of a job's work.
    """
    spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")
    feed = read_parquet(spark, table_path(tables_dir, FEED_ENVELOPES), ENVELOPE, **PLAIN_READS)
    return feed.repartition("ingest_key")


def read_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metric history as it is, repeats and old versions included."""
    return read_parquet(spark, table_path(tables_dir, METRIC_HISTORY), METRIC)


def read_carrier_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier dimension as (carrier_id bigint, name string).

    The stored key is the id as decimal text; a key in any other form, such as
    one with spaces or leading zeros, matches no carrier.
    """
    raw = read_parquet(spark, table_path(tables_dir, CARRIER_NAME_TABLE), CARRIER_NAMES)
    return raw.select(F.col("carrier_key").try_cast("bigint").alias("carrier_id"), "name") \
        .where(F.col("carrier_id").cast("string") == F.col("carrier_key"))


def read_route_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official route catalog rows: row_no, servicio_deco, cli_dsc."""
    return read_parquet(spark, table_path(tables_dir, ROUTE_CATALOG_TABLE), ROUTE_CATALOG)


def read_route_catalog_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A route catalog exported from the workbook, as CSV (with a header) or Parquet.

    A CSV export has the columns ``row_no``, ``SERVICIO_DECO``, ``CLI_DSC``
    (names matched case-insensitively); every cell is read as text first so a
    code such as ``007`` keeps its zeros.
    """
    if fmt == "parquet":
        return read_parquet(spark, path, ROUTE_CATALOG)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in ROUTE_CATALOG.fields])
    raw = spark.read.format(fmt).option("header", True).schema(text).load(path)
    return raw.select(F.col("row_no").try_cast("bigint").alias("row_no"), "servicio_deco", "cli_dsc")


def read_carriers_json(spark: SparkSession, path: str) -> DataFrame:
    """A carrier dimension stored as one JSON object ``{"id": "name", ...}``.

    Returns (carrier_id bigint, name string); a missing file is empty.
    """
    schema = T.StructType([T.StructField("value", T.StringType())])
    text = spark.read.text(path, wholetext=True) if path_exists(spark, path) \
        else spark.createDataFrame([], schema)
    entries = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "name"))
    return entries.select(F.col("k").try_cast("bigint").alias("carrier_id"), "name") \
        .where(F.col("carrier_id").isNotNull())


def read_landed_envelopes(spark: SparkSession, landing_dir: str, stream: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes landed as JSON files, one object per file.

    The landing file's path relative to ``landing_dir`` is the ingest key
    (file names sort in arrival order) and its modification time is
    ``landed_at``. With ``stream=True`` this is a Structured Streaming source.
    """
    root = landing_dir.rstrip("/")
    pattern = f"{root}/*"
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(ENVELOPE_BODY).option("multiLine", True) \
        .option("recursiveFileLookup", True)
    if stream:
        # By default a stream ignores files a week older than the newest one, which would lose backfills.
        reader = reader.option("maxFileAge", "36500d")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.json(root if stream else pattern)
    path = F.col("_metadata.file_path")
    # file_path is a URI; keep the part after the landing folder's name.
    marker = "/" + root.rsplit("/", 1)[-1] + "/"
    key = F.substring_index(path, marker, -1)
    return df.select(
        key.alias("ingest_key"),
        "fecha_consulta",
        "posiciones",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
