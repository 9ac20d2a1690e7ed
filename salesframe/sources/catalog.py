"""Publishing relations in the Spark catalog: raw tables, views and tables.

Schemas (databases) are named as configured, trimmed, with no prefix; with no
schema configured a relation goes to the session's current database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesframe.sources.raw import check_columns, table_path
from salesframe.sources.schemas import raw_schema


def quote(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def resolve_schema(spark: SparkSession, custom: str | None) -> str:
    """The schema a relation goes to: the current database when ``custom`` is None,
    else ``custom`` trimmed. An empty string is kept (and rejected by the catalog)."""
    if custom is None:
        return spark.catalog.currentDatabase()
    return custom.strip()


def ensure_schema(spark: SparkSession, schema: str, location_root: str | None = None) -> None:
    """Create ``schema`` if absent, with its files below ``location_root`` when given."""
    if spark.catalog.databaseExists(schema):
        return
    where = f" LOCATION '{location_root.rstrip('/')}/{schema}.db'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(schema)}{where}")


def raw_relation(spark: SparkSession, base_dir: str, table: str) -> str:
    """How SQL names the files of a raw table.

    Views over it read the files in place, so later changes to the raw data
    show through, and nothing is registered or replaced in the catalog.
    A missing declared column raises an error.
    """
    path = table_path(base_dir, table)
    check_columns(spark.read.parquet(path).schema, raw_schema(table), table)
    return f"parquet.{quote(path)}"


def publish_view(spark: SparkSession, select_sql: str, name: str, schema: str | None = None) -> str:
    """Create or replace a persistent view; returns its qualified name.

    A view stores only its query, so every read sees the current raw data.
    """
    target = f"{quote(resolve_schema(spark, schema))}.{quote(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS {select_sql}")
    return target


def publish_table(df: DataFrame, name: str, schema: str | None = None) -> str:
    """Store ``df`` as a parquet table, replacing all earlier contents; returns its name.

    The new rows go to a folder of their own, and the name is switched to it
    when they are complete: a write that fails leaves the table as it was, and
    ``df`` may read the table that it replaces. Folders of earlier versions
    stay for queries that still read them.
    """
    spark = df.sparkSession
    database = resolve_schema(spark, schema)
    target = f"{quote(database)}.{quote(name)}"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    written = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(target):
        current = spark.catalog.getTable(target)
        if current.tableType == "EXTERNAL" and spark.table(target).schema == written:
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(target)
            return target
        spark.sql(f"DROP {'VIEW' if current.tableType == 'VIEW' else 'TABLE'} {target}")
    spark.catalog.createTable(target, path=folder, source="parquet", schema=written)
    return target
