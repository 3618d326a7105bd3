"""Writers of small published artefacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_carriers_json(names: DataFrame, path: str) -> None:
    """Writes the carrier dimension as one JSON object ``{"id": "name", ...}``.

    Keys are the ids as decimal text in ascending order; text is UTF-8 with
    accents unescaped. The previous object at ``path`` is replaced. The
    dimension holds one row per carrier, so it is gathered into one object
    in a single task.
    """
    entries = names.select(F.struct(F.col("carrier_id").cast("string").alias("k"),
                                    F.col("name").alias("v")).alias("e"))
    obj = entries.agg(F.array_sort(F.collect_list("e"), lambda a, b: F.when(
        a["k"].cast("bigint") < b["k"].cast("bigint"), -1).when(
        a["k"].cast("bigint") > b["k"].cast("bigint"), 1).otherwise(0)).alias("entries"))
    text = obj.select(F.to_json(F.map_from_entries("entries")).alias("value"))
    text.coalesce(1).write.mode("overwrite").text(path)
