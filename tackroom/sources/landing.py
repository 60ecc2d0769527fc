"""Landing exports into the raw layer, unchanged except for lineage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tackroom.sources.entities import ENTITIES, RAW_TABLE
from tackroom.sources.exports import stamp_lineage, validate_bundle
from tackroom.sources.lake import read_layer, table_path


def land_raw(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    raw_root: str,
    source: str,
    extracted_at: str,
) -> DataFrame:
    """Overwrite the raw layer with the exports, stamped with _source and one _extracted_at.

    Values land as the same text; no business logic runs here. Returns one row per
    entity with the number of rows landed, counted from the written files.
    """
    validate_bundle(exports)
    counts = []
    for entity in ENTITIES:
        name = f"{RAW_TABLE[entity]}.parquet"
        stamp_lineage(exports[entity], source, extracted_at).write.mode("overwrite").parquet(
            table_path(raw_root, name)
        )
        counts.append((entity, read_layer(spark, raw_root, name).count()))
    return spark.createDataFrame(counts, "entity string, rows bigint")
