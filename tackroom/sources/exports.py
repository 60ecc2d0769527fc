"""Reading entity exports and raw tables.

Exports are read as text, columns found by name (so their order does not matter
and extra columns are ignored). A missing export is an empty entity; an export
that exists but cannot be read fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, FloatType, TimestampNTZType, TimestampType

from tackroom.sources.entities import ENTITIES, ENTITY_COLUMNS, LINEAGE, RAW_TABLE, raw_schema
from tackroom.sources.lake import table_path

FORMATS = ("csv", "parquet")


def _is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_export(
    spark: SparkSession,
    path: str,
    entity: str,
    fmt: str = "csv",
    null_values: tuple[str, ...] = (),
) -> DataFrame:
    """One entity export as nullable text in canonical column order.

    CSV is read with its header and no type inference, so '007' stays '007', and quoted
    fields may hold line breaks. Typed Parquet columns are shown as a spreadsheet would
    (see `export_text`). An empty field is NULL, as is any of `null_values`. A missing file gives an empty
    table with the canonical columns.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {FORMATS}")
    columns = ENTITY_COLUMNS[entity]
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("inferSchema", False).option("multiLine", True)
        reader = reader.option("mode", "FAILFAST")
    try:
        df = reader.format(fmt).load(path)
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], raw_schema(entity, lineage=False))
        raise
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for c in columns:
        src = present.get(c.lower())
        value = export_text(F.col(f"`{src.name}`"), src.dataType) if src else F.lit(None).cast("string")
        value = F.when(value != "", value)
        if null_values:
            value = F.when(~value.isin(list(null_values)), value)
        cols.append(value.alias(c))
    return df.select(*cols)


def read_exports(
    spark: SparkSession,
    directory: str,
    fmt: str = "csv",
    names: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """All four entity exports from a directory: `<name>.csv` (or `.parquet`) per entity.

    `names` maps an entity to its export file stem; by default the stem is the raw
    table name (orders are exported as 'order_headers').
    """
    names = dict(names or RAW_TABLE)
    ext = "csv" if fmt == "csv" else "parquet"
    return {e: read_export(spark, table_path(directory, f"{names[e]}.{ext}"), e, fmt) for e in ENTITIES}


ROW_ID = "_row_id"


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `_row_id`: a hash of the source file and the row's position in it.

    It identifies each raw row exactly, even among exact copies, and is the same on
    every read, so a retried task or a second pass over the table sees the same ids.
    `df` must be a file scan.
    """
    rid = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos"))
    return df.withColumn(ROW_ID, rid)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The landed raw layer: one Parquet table per entity, `<root>/<raw name>.parquet`,
    each row carrying its `_row_id`."""
    return {e: with_row_id(spark.read.parquet(table_path(root, f"{RAW_TABLE[e]}.parquet"))) for e in ENTITIES}


def stamp_lineage(df: DataFrame, source: str, extracted_at: str) -> DataFrame:
    """Set _source and one run-wide _extracted_at, replacing any earlier lineage."""
    base = [c for c in df.columns if c not in LINEAGE]
    return df.select(*base, F.lit(extracted_at).alias("_extracted_at"), F.lit(source).alias("_source"))


def validate_bundle(tables: Mapping[str, DataFrame]) -> None:
    """Raise ValueError unless all four entities are present with their canonical columns."""
    missing = [e for e in ENTITIES if e not in tables]
    if missing:
        raise ValueError(f"missing entities: {missing}")
    for e in ENTITIES:
        absent = [c for c in ENTITY_COLUMNS[e] if c not in tables[e].columns]
        if absent:
            raise ValueError(f"{e} lacks columns {absent}")


def export_text(c: Column, dtype: DataType) -> Column:
    """A typed export value as nullable text, the way a spreadsheet shows it.

    Floating-point values go through a decimal so that 1e7 lands as '10000000.0',
    never '1.0E7'; NaN lands as NULL, like any missing value.
    """
    if isinstance(dtype, (DoubleType, FloatType)):
        fixed = F.regexp_replace(c.try_cast(DecimalType(38, 10)).cast("string"), r"(\.[0-9]+?)0*$", "$1")
        return F.when(~F.isnan(c), fixed)
    return c.cast("string")


def stringify(df: DataFrame) -> DataFrame:
    """Every column of an export as nullable text (see export_text)."""
    return df.select(*[export_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def load_source(spark: SparkSession, source: str, **options) -> dict[str, DataFrame]:
    """The four entities from a source picked by name, case-insensitively.

    'csv' and 'parquet' read exports from options['directory']; 'tables' takes
    caller-supplied DataFrames from options['tables'] (entity to frame) and renders
    them as text. An unknown source or a missing entity raises ValueError.
    """
    kind = source.strip().lower()
    if kind in FORMATS:
        if "directory" not in options:
            raise ValueError(f"source {source!r} needs a directory")
        tables = read_exports(spark, options["directory"], fmt=kind, names=options.get("names"))
    elif kind == "tables":
        given = options.get("tables") or {}
        validate_bundle(given)
        tables = {e: stringify(given[e].select(*ENTITY_COLUMNS[e])) for e in ENTITIES}
    else:
        raise ValueError(f"unknown source {source!r}; expected one of {FORMATS + ('tables',)}")
    validate_bundle(tables)
    return tables


def clean_as_export(clean: DataFrame, entity: str) -> DataFrame:
    """A clean entity rendered back to export text: the canonical columns plus lineage.

    Decimals lose trailing zeros, times print as 'yyyy-MM-dd HH:mm:ss' and dates as
    'yyyy-MM-dd', so cleaning the result again gives the same clean rows.
    """
    fields = {f.name: f.dataType for f in clean.schema.fields}
    cols = []
    for name in ENTITY_COLUMNS[entity] + LINEAGE:
        dtype = fields[name]
        c = F.col(name)
        if isinstance(dtype, DecimalType):
            text = F.regexp_replace(c.cast("string"), r"(\.[0-9]+?)0*$", "$1")
        elif isinstance(dtype, (TimestampNTZType, TimestampType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(dtype, DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        cols.append(text.alias(name))
    return clean.select(*cols)
