"""Session helpers: the shared working folder and fresh run folders in it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs checkpoint there and stateful jobs keep their tables there.
    On a cluster it must be set: a machine-local folder is not visible to the
    executors. Only a local-mode session, whose executors share the driver's
    file system, gets a fresh temporary folder when the setting is absent.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="salesframe-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder, and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder below which this application creates the schemas it publishes to.

    One folder per application: a schema that already exists in the catalog
    keeps its own location, and a schema created now never lands on files
    that an earlier application left behind.
    """
    return f"{shared_dir(spark)}/warehouse/{spark.sparkContext.applicationId}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and drop its lineage.

    Used between iterations of iterative jobs so that plans stay small and a
    lost executor recomputes from the checkpoint, not from the first step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
