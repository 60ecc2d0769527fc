"""Publishing tables by name, all at the same moment.

Every table is written to a fresh, run-specific location first. Then each name is defined anew as
a view that reads its earlier location up to the present version number and its new location from
the next number on. Last, the view `published_version` is replaced by one that holds the next
number: this single step moves all names, so a reader of several tables never mixes two runs, and
a run that stops before it has published nothing. Spark resolves the number when it plans a query
and reads the chosen location only. Earlier locations are left in place for readers that still
hold them. One run may publish at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tackroom.sources.lake import table_path

VERSION = "published_version"
# Properties of a published view: its two locations and the version that starts the second one.
EARLIER, LATER, SINCE = "published.earlier", "published.later", "published.since"


def _qualified(name: str, database: str) -> str:
    return f"`{database}`.`{name}`"


def _present_version(spark: SparkSession, database: str) -> int:
    """The version that readers see; it starts at 0."""
    name = _qualified(VERSION, database)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS SELECT 0 AS version")
    return spark.table(name).first()["version"]


def _present_location(spark: SparkSession, name: str, version: int) -> str | None:
    """Where a published name reads its rows at a version."""
    if not spark.catalog.tableExists(name):
        return None
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if SINCE not in properties:
        return None
    return properties[LATER] if version >= int(properties[SINCE]) else properties.get(EARLIER)


def prepare_table(spark: SparkSession, name: str, location: str, version: int, database: str) -> None:
    """Let `name` read the Parquet data at `location` once `version` + 1 is published.

    The columns are those found at `location`; until then, columns that the earlier data lack or
    hold in another type are NULL. A name that is new has no rows until then.
    """
    qualified, number = _qualified(name, database), f"(SELECT version FROM {_qualified(VERSION, database)})"
    columns = spark.read.parquet(location).schema.fields
    listed = ", ".join(f"`{c.name}`" for c in columns)
    query = f"SELECT {listed} FROM parquet.`{location}` WHERE {number} > {version}"
    properties = {LATER: location, SINCE: str(version + 1)}
    earlier = _present_location(spark, qualified, version)
    if earlier:
        known = {c.name: c.dataType for c in spark.read.parquet(earlier).schema.fields}
        same = lambda c: known.get(c.name) == c.dataType
        old = ", ".join(f"`{c.name}`" if same(c) else f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
        query += f" UNION ALL SELECT {old} FROM parquet.`{earlier}` WHERE {number} <= {version}"
        properties[EARLIER] = earlier
    stated = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} TBLPROPERTIES ({stated}) AS {query}")


def write_run(tables: Mapping[str, DataFrame], run_root: str) -> dict[str, str]:
    """Write every table under `run_root` (overwriting a rerun of the same run)."""
    paths = {}
    for name, df in tables.items():
        path = table_path(run_root, name)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def publish_locations(
    spark: SparkSession, locations: Mapping[str, str], database: str | None = None
) -> DataFrame:
    """Move all names to their written locations at once; return table_name and row_count."""
    database = database or spark.catalog.currentDatabase()
    version = _present_version(spark, database)
    rows = [(name, spark.read.parquet(path).count()) for name, path in locations.items()]
    for name, path in locations.items():
        prepare_table(spark, name, path, version, database)
    spark.sql(f"CREATE OR REPLACE VIEW {_qualified(VERSION, database)} AS SELECT {version + 1} AS version")
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], run_root: str, database: str | None = None
) -> DataFrame:
    """Write the tables to `run_root`, then switch all names to their new version."""
    return publish_locations(spark, write_run(tables, run_root), database)
