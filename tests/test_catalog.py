"""Published tables: replaced as a whole, or left as they were."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesframe.sources.catalog import ensure_schema, publish_table


@pytest.fixture
def schema(spark, tmp_path):
    name = f"s{tmp_path.name}".replace("-", "_")
    ensure_schema(spark, name, str(tmp_path))
    return name


def test_a_table_can_be_built_from_itself_and_change_its_columns(spark, schema):
    name = publish_table(spark.range(3), "t", schema)
    publish_table(spark.table(name).where("id > 0"), "t", schema)
    assert sorted(r[0] for r in spark.table(name).collect()) == [1, 2]
    publish_table(spark.table(name).select(F.col("id").cast("string").alias("key")), "t", schema)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("1",), ("2",)]
    assert spark.table(name).columns == ["key"]


def test_a_failed_write_keeps_the_old_rows(spark, schema):
    name = publish_table(spark.range(5), "t", schema)
    bad = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        publish_table(bad, "t", schema)
    assert spark.table(name).count() == 5
