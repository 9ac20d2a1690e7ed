"""Raw tables read as file streams with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.sources.raw import table_path
from salesframe.sources.schemas import raw_schema


def stream_path(base_dir: str, table: str) -> str:
    """A path pattern that matches the table whether it is one file or a folder of files.

    The file stream source needs a folder or a glob; a one-character class on
    the last letter turns the plain path into a glob that matches only itself.
    """
    path = table_path(base_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw ``table`` as an append-only stream under its declared schema (never inferred)."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base_dir, table))


def stream_folder(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder into which extract files of raw ``table`` land, as a stream.

    Files may land directly in the folder or in subfolders, one per drop.
    """
    reader = spark.readStream.schema(raw_schema(table)).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
