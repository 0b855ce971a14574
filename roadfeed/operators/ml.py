"""Learning jobs: hotspot centres per region and a clearance-time model.

Hotspots run Lloyd's k-means for every region at once: each iteration joins
the points with their region's list of k centres, assigns each point to the
nearest, and averages per (region, cluster) -- no per-region driver loop.  Centres are checkpointed each iteration.

The clearance model is a Spark ML pipeline (indexers, one-hot encoding,
vector assembly, gradient-boosted trees) trained on cleared incidents, with
a deterministic hash split so held-out accuracy can be reported.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions.geo import EARTH_RADIUS_KM
from roadfeed.session import work_root


def _unit_vector(lon: Column, lat: Column) -> Column:
    lon, lat = F.radians(lon), F.radians(lat)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def _dot(a: Column, b: Column) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def kmeans_per_group(points: DataFrame, group: str, k: int = 5, tol_km: float = 0.01) -> DataFrame:
    """k-means on (lon, lat) within each ``group``; distance is great-circle.

    Initial centres are the k points with the smallest hash of their id, a
    deterministic spread-out choice; the ``row_number() <= k`` filter lets
    Spark keep a partial top-k per task before the shuffle, so a region with
    most of the points does not funnel them into one task.

    Points are unit vectors: the nearest centre is the one with the largest dot
    product, and a cluster's mean direction is its best centre by the same
    measure.  No step can make the clustering worse, so the centres settle; the
    loop ends when none moves more than ``tol_km``.  Each point is compared with
    its group's centres in its own row.  Returns
    ``group, cluster, lon, lat, n_points, iterations``.
    """
    work_root(points.sparkSession)
    pts = points.select(group, "pid", _unit_vector(F.col("lon"), F.col("lat")).alias("v")).checkpoint()
    w = Window.partitionBy(group).orderBy(F.xxhash64("pid"), "pid")
    centres = (
        pts.withColumn("cluster", F.row_number().over(w) - 1).where(F.col("cluster") < k)
        .select(group, "cluster", F.col("v").alias("c")).checkpoint()
    )
    iterations, shift = 0, float("inf")
    while shift is not None and shift > tol_km:
        iterations += 1
        options = centres.groupBy(group).agg(F.collect_list(F.struct("cluster", "c")).alias("options"))
        scored = F.transform("options", lambda o: F.struct(_dot(F.col("v"), o["c"]).alias("near"), (-o["cluster"]).alias("cluster")))
        means = (
            pts.join(options, group).select(group, "v", (-F.array_max(scored)["cluster"]).alias("cluster"))
            .groupBy(group, "cluster")
            .agg(F.array(*[F.avg(F.col("v")[i]) for i in range(3)]).alias("m"), F.count(F.lit(1)).alias("n_points"))
        )
        length = F.sqrt(_dot(F.col("m"), F.col("m")))
        moved = F.when(length > 0, F.transform("m", lambda x: x / length))
        new = centres.select(group, "cluster", "c").join(means, [group, "cluster"], "left").select(
            group, "cluster", F.coalesce(moved, "c").alias("c"), F.coalesce("n_points", F.lit(0)).alias("n_points"),
            F.col("c").alias("old"),
        ).checkpoint()
        away = F.transform(F.arrays_zip("c", "old"), lambda p: (p["c"] - p["old"]) * (p["c"] - p["old"]))
        shift = new.agg(F.max(EARTH_RADIUS_KM * F.sqrt(away[0] + away[1] + away[2]))).first()[0]
        centres = new.drop("old")
    c = F.col("c")
    return centres.select(
        group, F.col("cluster").cast("int").alias("cluster"), F.degrees(F.atan2(c[1], c[0])).alias("lon"),
        F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c[2])))).alias("lat"),
        F.col("n_points").cast("bigint").alias("n_points"), F.lit(iterations).alias("iterations"),
    )


FEATURES_CAT = ["category", "magnitude", "road"]
FEATURES_NUM = ["lon", "lat", "hour_of_day", "day_of_week", "temp", "precip_intensity", "first_delay"]
HASHED_NAMES = 512


def clearance_model(examples: DataFrame, test_fraction_pct: int = 20, seed: int = 7) -> DataFrame:
    """Train on cleared incidents and report held-out accuracy.

    ``examples`` has the categorical and numeric features above and the label
    ``duration_minutes``.  Incidents go to the test set by a hash of their
    key, so the split is stable across runs.  Returns one row of metrics,
    with the constant-mean predictor as a baseline.
    """
    ex = examples.fillna(0.0, subset=["temp", "precip_intensity", "first_delay"]).fillna(
        "unknown", subset=FEATURES_CAT
    )
    is_test = F.pmod(F.xxhash64("region", "incedent_id"), F.lit(100)) < test_fraction_pct
    train = ex.where(~is_test)
    test = ex.where(is_test)
    # Hashed, as the road names are as many as the data has: no vocabulary is gathered.
    stages = [
        FeatureHasher(inputCols=FEATURES_CAT, outputCol="names", numFeatures=HASHED_NAMES),
        VectorAssembler(inputCols=["names", *FEATURES_NUM], outputCol="features", handleInvalid="keep"),
    ]
    stages.append(GBTRegressor(featuresCol="features", labelCol="duration_minutes", maxIter=30, maxDepth=4, seed=seed))
    model = Pipeline(stages=stages).fit(train)
    mean = train.agg(F.avg("duration_minutes")).first()[0] or 0.0
    pred = model.transform(test)
    err = F.col("prediction") - F.col("duration_minutes")
    base = F.lit(mean) - F.col("duration_minutes")
    return pred.agg(
        F.lit("gbt").alias("model"),
        F.lit(train.count()).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse_minutes"),
        F.avg(F.abs(err)).alias("mae_minutes"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse_minutes"),
        F.corr("prediction", "duration_minutes").alias("corr"),
    )
