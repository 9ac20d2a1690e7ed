"""Binary classifiers and k-means segments on Spark ML.

Features are hashed (``FeatureHasher``): no vocabulary is collected to the
driver, so a category with millions of values costs no more than one with a
handful. Training is a distributed logistic
regression; scoring is a plain projection that keeps the input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.session import cut_lineage, new_run_dir

LABEL = "_label"


def log_value(c: str) -> Column:
    """log10(1 + x) of a non-negative amount or count; NULL and negative become 0."""
    return F.log10(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) + 1.0)


def category(c: str | Column) -> Column:
    """A category as trimmed lower-case text, with NULL as its own value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(col)), F.lit("<none>"))


def fit_and_score(
    train: DataFrame,
    score: DataFrame,
    id_col: str,
    label: Column,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    num_features: int = 1 << 12,
    reg_param: float = 0.01,
) -> DataFrame:
    """Train on ``train`` (``label`` true/false) and return ``id_col, score`` for ``score``.

    ``categorical`` and ``numeric`` name prepared columns of both inputs. The
    score is the model's probability of the positive class, in [0, 1].
    """
    stages = [
        FeatureHasher(
            inputCols=[*categorical, *numeric], categoricalCols=list(categorical), outputCol="_features", numFeatures=num_features
        ),
        LogisticRegression(featuresCol="_features", labelCol=LABEL, maxIter=100, regParam=reg_param, elasticNetParam=0.0),
    ]
    prepared = train.withColumn(LABEL, F.coalesce(label, F.lit(False)).cast("double"))
    # A fitted model keeps its training summary, and with it the session, which cannot be
    # sent to tasks once a query of it was observed. The stored model has no summary.
    folder = new_run_dir(train.sparkSession, "classifier")
    Pipeline(stages=stages).fit(prepared).save(folder)
    scored = PipelineModel.load(folder).transform(score)
    return scored.select(id_col, vector_to_array("probability")[1].alias("score"))


def _assign(points: DataFrame, centers: list[tuple[float, float]], name: str) -> DataFrame:
    """Nearest center by squared Euclidean distance; ties go to the lower index."""
    d = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centers]
    seg = F.lit(len(centers) - 1)
    for i in range(len(centers) - 2, -1, -1):
        nearest = F.lit(True)
        for j in range(i + 1, len(centers)):
            nearest = nearest & (d[i] <= d[j])
        for j in range(i):
            nearest = nearest & (d[i] < d[j])
        seg = F.when(nearest, F.lit(i)).otherwise(seg)
    return points.withColumn(name, seg)


def _means(assigned: DataFrame, seg: str, k: int) -> list[tuple[float, float] | None]:
    rows = {r[seg]: (r["mx"], r["my"]) for r in assigned.groupBy(seg).agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()}
    return [rows.get(i) for i in range(k)]


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments of 2-d points (columns ``x``, ``y``) at a fixed point of k-means.

    Spark ML's k-means gives the start; exact Lloyd rounds follow until no
    point changes segment, so every point is at its nearest centroid and every
    centroid is the mean of its points. Each round is one scan with a k-row
    aggregate; only the k centroids travel to the driver. A segment that
    empties is restarted at the point farthest from its centroid.
    Returns the input columns plus ``segment``, ``centroid_x``, ``centroid_y``
    and ``distance``. Raises ValueError for fewer distinct points than segments.
    """
    points = cut_lineage(points)
    if points.select("x", "y").distinct().limit(k).count() < k:
        raise ValueError(f"{k} segments need at least {k} distinct points")
    start = KMeans(k=k, seed=seed, featuresCol="_xy", maxIter=50, tol=0.0).fit(
        VectorAssembler(inputCols=["x", "y"], outputCol="_xy").transform(points)
    )
    centers = [(float(c[0]), float(c[1])) for c in start.clusterCenters()]
    while True:
        assigned = _assign(points, centers, "_seg")
        means = _means(assigned, "_seg", k)
        if any(m is None for m in means):
            own = F.lit(0.0)
            for i, (cx, cy) in enumerate(centers):
                own = F.when(F.col("_seg") == i, (F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2).otherwise(own)
            far = assigned.agg(F.max_by(F.struct("x", "y"), own).alias("p")).first()["p"]
            centers = [m if m is not None else (far["x"], far["y"]) for m in means]
            continue
        moved = _assign(assigned, means, "_next").where(F.col("_seg") != F.col("_next")).limit(1).count()
        centers = means
        if moved == 0:
            break
    final = _assign(points, centers, "segment")
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centers]), F.col("segment") + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centers]), F.col("segment") + 1)
    return (
        final.withColumn("centroid_x", cx)
        .withColumn("centroid_y", cy)
        .withColumn("distance", F.sqrt((F.col("x") - F.col("centroid_x")) ** 2 + (F.col("y") - F.col("centroid_y")) ** 2))
        .withColumn("segment", F.col("segment").cast("int"))
    )
