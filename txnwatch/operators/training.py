"""Training the two-cluster model and measuring its clusters.

Feature rows are per transaction: each training row carries the totals of its
one-minute tumbling sender window, so a window of n transactions weighs n.
Features are scaled by their sample standard deviation without centring.

Everything here is a distributed pass over the feature rows; the driver only
holds per-cluster or per-feature summaries (k rows or 3 numbers), which is all
an iterative algorithm such as Lloyd's needs between passes.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from txnwatch.operators import windows as W
from txnwatch.operators.scoring import FRAUD, NORMAL, FrozenModel

FEATURE_COLUMNS = (W.COUNT, W.AMOUNT, W.FAILED)


def feature_rows(history_tx: DataFrame, window_seconds: int = 60) -> DataFrame:
    """One row per training transaction with its tumbling window's totals.

    Rows without an event time, or whose window has no amount, are left out;
    repeated lines each give a row.  Columns: transaction_id, window_start,
    sender_account and the three features.
    """
    rows = W.transaction_windows(history_tx, window_seconds, window_seconds)
    return rows.filter(F.col(W.AMOUNT).isNotNull())


def scale_statistics(rows: DataFrame) -> DataFrame:
    """n and the sample standard deviation of each feature (null when n < 2)."""
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(F.col(W.COUNT).cast("double")).alias("sd_count"),
        F.stddev_samp(F.col(W.AMOUNT)).alias("sd_amount"),
        F.stddev_samp(F.col(W.FAILED).cast("double")).alias("sd_failed"),
    )


def fit_scales(rows: DataFrame) -> tuple[float | None, float | None, float | None]:
    """The three deviations, read into the driver (one row)."""
    stats = scale_statistics(rows).first()
    return stats["sd_count"], stats["sd_amount"], stats["sd_failed"]


def _scaled(x: Column, sd: float | None) -> Column:
    if sd is None or (isinstance(sd, float) and math.isnan(sd)):
        return F.lit(None).cast("double")
    if sd == 0:
        return F.lit(0.0)
    return x.cast("double") / F.lit(float(sd))


def scaled_columns(sds) -> list[Column]:
    return [_scaled(F.col(c), sd).alias(f"_s{i}") for i, (c, sd) in enumerate(zip(FEATURE_COLUMNS, sds))]


def scaled_vectors(rows: DataFrame, sds) -> DataFrame:
    """features = [count, amount, failed]; scaled_features = each over its deviation."""
    feats = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    scaled = F.array(*[_scaled(F.col(c), sd) for c, sd in zip(FEATURE_COLUMNS, sds)])
    return rows.select(
        "transaction_id", "window_start", feats.alias("features"), scaled.alias("scaled_features")
    )


def nearest(points: list[Column], centres: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre by Euclidean distance, ties to the lower index."""
    candidates = []
    for i, centre in enumerate(centres):
        terms = [(p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(points, centre)]
        dist = terms[0]
        for t in terms[1:]:
            dist = dist + t
        candidates.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*candidates)).getField("i")


def cluster_shares(assigned: DataFrame, cluster_col: str = "cluster", weight: str | None = None) -> DataFrame:
    """Rows per cluster and their share in percent, rounded half up to 2 places.

    With ``weight`` each input row stands for that many rows.  The rounding is
    done in integer hundredths of a percent, so it is exact.
    """
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = assigned.groupBy(cluster_col).agg(size.cast("long").alias("transactions"))
    # The window runs over the k per-cluster rows only.
    total = F.sum("transactions").over(Window.partitionBy())
    hundredths = F.floor((F.col("transactions") * F.lit(20000) + total) / (total * F.lit(2)))
    return sizes.withColumn("percentage", (hundredths / F.lit(100.0)).cast("double"))


# ---------------------------------------------------------------- silhouette


def weighted_scales(rows: DataFrame, weight: str, cols=FEATURE_COLUMNS) -> tuple:
    """Sample standard deviations of ``cols`` where each row stands for ``weight`` rows (None if fewer than 2)."""
    w = F.col(weight).cast("double")
    first = rows.agg(
        F.sum(w).alias("n"),
        *[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"mean{i}") for i, c in enumerate(cols)],
        *[(F.min(c) == F.max(c)).alias(f"constant{i}") for i, c in enumerate(cols)],
    ).first()
    n = first["n"] or 0.0
    if n < 2:
        return tuple(None for _ in cols)
    # Squares of differences from the mean: a difference of large sums of squares would leave rounding noise.
    gaps = [F.col(c) - F.lit(first[f"mean{i}"]) for i, c in enumerate(cols)]
    squares = rows.agg(*[F.sum(w * gap * gap) for gap in gaps]).first()
    return tuple(0.0 if first[f"constant{i}"] else math.sqrt(q / (n - 1)) for i, q in enumerate(squares))


def silhouette(points: DataFrame, vector_cols: list[str], cluster_col: str = "cluster", weight: str | None = None) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, in closed form.

    For a point x of cluster A, the mean squared distance to A's points
    (itself included) is |x|^2 - 2 x.mean_A + mean_A(|y|^2), so one pass
    computes per-cluster count, mean and mean squared norm, and a second pass
    scores each point.  No pairs of points are formed.  With ``weight`` each
    row stands for that many identical points.
    """
    dims = [F.col(c) for c in vector_cols]
    norm2 = sum_cols([d * d for d in dims])
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    stats_rows = (
        points.groupBy(cluster_col)
        .agg(
            F.sum(w).alias("_w"),
            *[F.sum(w * d).alias(f"_s{i}") for i, d in enumerate(dims)],
            F.sum(w * norm2).alias("_q"),
        )
        .select(
            cluster_col,
            F.col("_w").cast("long").alias("n"),
            *[(F.col(f"_s{i}") / F.col("_w")).alias(f"m{i}") for i in range(len(dims))],
            (F.col("_q") / F.col("_w")).alias("q"),
        )
        .collect()
    )
    n_points = sum(r["n"] for r in stats_rows)
    spark = points.sparkSession
    schema = StructType([StructField("silhouette", DoubleType()), StructField("points", LongType())])
    if len(stats_rows) < 2:
        return spark.createDataFrame([(None, int(n_points))], schema)
    stats = {r[cluster_col]: r for r in stats_rows}

    def mean_dist(r) -> Column:
        dot = sum_cols([d * F.lit(float(r[f"m{i}"])) for i, d in enumerate(dims)])
        return norm2 - F.lit(2.0) * dot + F.lit(float(r["q"]))

    own = other = size = None
    for c, r in stats.items():
        is_c = F.col(cluster_col) == c
        others = [mean_dist(stats[o]) for o in stats if o != c]
        best = others[0] if len(others) == 1 else F.least(*others)
        own = F.when(is_c, mean_dist(r)) if own is None else own.when(is_c, mean_dist(r))
        other = F.when(is_c, best) if other is None else other.when(is_c, best)
        n_c = F.lit(int(r["n"]))
        size = F.when(is_c, n_c) if size is None else size.when(is_c, n_c)
    a, b = own, other
    denom = F.greatest(a, b)
    s = F.when((size == 1) | (denom == 0), F.lit(0.0)).otherwise((b - a) / denom)
    return points.agg(
        (F.sum(w * s) / F.sum(w)).alias("silhouette"), F.sum(w).cast("long").alias("points")
    )


def sum_cols(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


# ---------------------------------------------------------------- Lloyd iterations


@dataclass
class LloydResult:
    centres: list[tuple[float, ...]]
    points: list[int]
    iterations: int


def lloyd(
    points: DataFrame,
    vector_cols: list[str],
    start: list[tuple[float, ...]],
    max_iter: int = 20,
    tol: float = 1e-4,
    weight: str | None = None,
) -> LloydResult:
    """Lloyd's algorithm from fixed start centres.

    Each iteration is one distributed pass: assign every point to its nearest
    centre, then average per cluster (k rows reach the driver).  A centre with
    no points stays where it is.  Stops after the first iteration in which no
    centre moves more than ``tol``, or after ``max_iter``.  With ``weight``
    each row stands for that many identical points.
    """
    dims = [F.col(c) for c in vector_cols]
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    centres = [tuple(float(x) for x in c) for c in start]
    counts = [0] * len(centres)
    iterations = 0
    for _ in range(max_iter):
        iterations += 1
        label = nearest(dims, centres)
        rows = (
            points.groupBy(label.alias("_c"))
            .agg(F.sum(w).alias("_w"), *[F.sum(w * d).alias(f"_s{i}") for i, d in enumerate(dims)])
            .select(
                "_c",
                F.col("_w").cast("long").alias("n"),
                *[(F.col(f"_s{i}") / F.col("_w")).alias(f"m{i}") for i in range(len(dims))],
            )
            .collect()
        )
        moved = 0.0
        new_centres = list(centres)
        counts = [0] * len(centres)
        for r in rows:
            c = r["_c"]
            counts[c] = int(r["n"])
            new_centres[c] = tuple(float(r[f"m{i}"]) for i in range(len(dims)))
        for old, new in zip(centres, new_centres):
            moved = max(moved, math.dist(old, new))
        centres = new_centres
        if moved <= tol:
            break
    return LloydResult(centres=centres, points=counts, iterations=iterations)


# ---------------------------------------------------------------- k-means training


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    fraud_cluster: int
    scales: tuple[float, float, float]
    scaled_centres: list[tuple[float, ...]]

    def frozen(self, name: str = "trained") -> FrozenModel:
        """The model as raw-unit centres and scales, scored like any frozen model."""
        clusters = tuple(range(len(self.scaled_centres)))
        return FrozenModel(
            name=name,
            clusters=clusters,
            roles=tuple(FRAUD if c == self.fraud_cluster else NORMAL for c in clusters),
            centres=tuple(
                tuple(x * s for x, s in zip(centre, self.scales)) for centre in self.scaled_centres
            ),
            scales=self.scales,
        )


def kmeans_pipeline(k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="error")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)
    kmeans = KMeans(
        featuresCol="scaled_features",
        predictionCol="prediction",
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        distanceMeasure="euclidean",
    )
    return Pipeline(stages=[assembler, scaler, kmeans])


def _fraud_cluster(sizes: dict[int, int], centres: list[tuple[float, ...]]) -> int:
    """The smaller cluster; on a tie the one whose scaled centre has the larger norm."""
    return min(sizes, key=lambda c: (sizes[c], -math.hypot(*centres[c]), c))


def train(rows: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> TrainedModel:
    """Fit scaler and k-means on feature rows and pick the fraud cluster."""
    model = kmeans_pipeline(k, seed, max_iter, tol).fit(rows)
    scaler, kmeans = model.stages[1], model.stages[2]
    scales = tuple(float(x) for x in scaler.std.toArray())
    centres = [tuple(float(x) for x in c) for c in kmeans.clusterCenters()]
    sizes = {c: 0 for c in range(len(centres))}
    for r in model.transform(rows).groupBy("prediction").count().collect():
        sizes[int(r["prediction"])] = int(r["count"])
    return TrainedModel(model, _fraud_cluster(sizes, centres), scales, centres)


CENTRES_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("cluster", IntegerType()),
        StructField("role", StringType()),
        StructField("centre_count", DoubleType()),
        StructField("centre_amount", DoubleType()),
        StructField("centre_failed", DoubleType()),
        StructField("sigma_count", DoubleType()),
        StructField("sigma_amount", DoubleType()),
        StructField("sigma_failed", DoubleType()),
    ]
)


def centres_frame(spark: SparkSession, model: FrozenModel) -> DataFrame:
    """A frozen model as rows of the centres table (raw units)."""
    rows = [
        (model.name, c, role, *centre, *model.scales)
        for c, role, centre in zip(model.clusters, model.roles, model.centres)
    ]
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def save(trained: TrainedModel, path: str, name: str = "trained") -> None:
    """Save the pipeline (fails if ``path`` exists), the fraud cluster and the raw-unit centres."""
    trained.pipeline.write().save(path)
    spark = SparkSession.getActiveSession()
    meta = {"fraud_cluster": trained.fraud_cluster, "name": name}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/txnwatch_meta")
    centres_frame(spark, trained.frozen(name)).coalesce(1).write.parquet(f"{path}/txnwatch_centres")


def load(spark: SparkSession, path: str) -> TrainedModel:
    """Load a model saved by ``save``; the fraud cluster comes back with it."""
    pipeline = PipelineModel.load(path)
    meta = json.loads(spark.read.text(f"{path}/txnwatch_meta").first()[0])
    scaler, kmeans = pipeline.stages[1], pipeline.stages[2]
    return TrainedModel(
        pipeline,
        int(meta["fraud_cluster"]),
        tuple(float(x) for x in scaler.std.toArray()),
        [tuple(float(x) for x in c) for c in kmeans.clusterCenters()],
    )


def scaled_array_columns(df: DataFrame, col: str = "scaled_features", dims: int = 3) -> DataFrame:
    arr = vector_to_array(F.col(col))
    return df.withColumns({f"_s{i}": arr[i] for i in range(dims)})
