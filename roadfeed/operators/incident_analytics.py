"""Analytics over published incident rows and kept snapshots.

Inputs are the DataFrames of :mod:`roadfeed.operators.incidents`:
``rows`` (the published columns plus region and positions) and ``kept``
(one row per kept (region, snapshot), empty snapshots included).

Grouping keys are chosen fine enough that a region holding a third of all
rows never lands in one task: per-incident keys (region, incedent_id),
per-cell keys, or aggregates that combine map-side.  Windows are used only
over sequences bounded by wall-clock time (snapshots of one region, slots)
or by the life of one incident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions.time import utc_day, utc_floor, utc_hour

SLOT_SECONDS = 300
SLOTS_PER_DAY = 288

ATTRS = ["traffic_model_id", "location", "category", "magnitude", "description", "estimated_end",
         "cause", "from_street", "to_street", "length", "delay", "road"]


def _last_row(*fields: str) -> Column:
    """Struct ordered so that max() picks the latest date, then the smallest positions."""
    return F.struct(
        F.col("date"), (-F.col("cluster_pos")).alias("ncp"), (-F.col("incident_pos")).alias("nip"),
        *[F.col(f) for f in fields],
    )


def lifecycle(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("incedent_id").isNotNull())
        .groupBy("region", "incedent_id")
        .agg(
            F.min("date").alias("first_seen"),
            F.max("date").alias("last_seen"),
            F.countDistinct("date").alias("n_snapshots"),
            F.max("delay").alias("max_delay"),
            F.max(_last_row("category", "magnitude")).alias("last"),
        )
        .select("region", "incedent_id", "first_seen", "last_seen", "n_snapshots", "max_delay",
                "last.category", "last.magnitude")
    )


def daily_region_counts(rows: DataFrame, kept: DataFrame) -> DataFrame:
    snaps = kept.groupBy("region", utc_day(F.col("snapshot")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_snapshots")
    )
    per_day = rows.groupBy("region", utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("incedent_id").alias("n_incidents")
    )
    z = F.lit(0).cast("bigint")
    return snaps.join(per_day, ["region", "day"], "left").select(
        "region", "day", "n_snapshots",
        F.coalesce("n_rows", z).alias("n_rows"), F.coalesce("n_incidents", z).alias("n_incidents"),
    )


def category_mix_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("region", utc_hour(F.col("date")).alias("hour"), "category").agg(
        F.countDistinct("incedent_id").alias("n_incidents")
    )


def road_delay_daily(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("road").isNotNull())
        .groupBy("road", utc_day(F.col("date")).alias("day"))
        .agg(
            F.countDistinct("incedent_id").alias("n_incidents"),
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def top_roads_by_delay(daily: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` roads per day; the rank filter lets Spark apply a partial
    group limit before the per-day shuffle."""
    w = Window.partitionBy("day").orderBy(F.col("max_delay").desc(), F.col("road").asc())
    return (
        daily.where(F.col("max_delay").isNotNull())
        .select("day", "road", "max_delay", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "road", "max_delay")
    )


def _lon() -> Column:
    return F.col("location.coordinates")[0]


def _lat() -> Column:
    return F.col("location.coordinates")[1]


def grid_density(rows: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    return (
        rows.where(_lon().isNotNull() & _lat().isNotNull())
        .groupBy(
            F.floor(_lon() * F.lit(float(cells_per_degree))).cast("int").alias("cell_x"),
            F.floor(_lat() * F.lit(float(cells_per_degree))).cast("int").alias("cell_y"),
            utc_day(F.col("date")).alias("day"),
        )
        .agg(F.countDistinct("region", "incedent_id").alias("n_incidents"))
    )


def _row_hash(cols: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of the columns (NULL-aware), computed map-side."""
    c = [y for x in cols for y in (F.col(x), F.col(x).isNull())]  # hashes pass over NULLs
    return [F.xxhash64(*c).alias("__h1"), F.hash(*c).alias("__h2")]


def duplicates_in_snapshot(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("incedent_id").isNotNull())
        .select("region", "date", "incedent_id", *_row_hash(ATTRS))
        .groupBy("region", "date", "incedent_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            ((F.min("__h1") == F.max("__h1")) & (F.min("__h2") == F.max("__h2"))).alias("identical"),
        )
        .where(F.col("n_copies") > 1)
    )


def covered_slots(kept: DataFrame) -> DataFrame:
    return kept.select("region", utc_floor(F.col("snapshot"), SLOT_SECONDS).alias("slot")).distinct()


def coverage(kept: DataFrame, envelopes: DataFrame) -> DataFrame:
    days = envelopes.select("region", utc_day(F.col("fetched_at")).alias("day")).distinct()
    covered = (
        covered_slots(kept)
        .groupBy("region", utc_day(F.col("slot")).alias("day"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_covered"))
    )
    n = F.coalesce(F.col("n_covered"), F.lit(0)).cast("int")
    return days.join(covered, ["region", "day"], "left").select(
        "region", "day", n.alias("n_covered"), (n / F.lit(float(SLOTS_PER_DAY))).alias("coverage")
    )


def gaps(kept: DataFrame) -> DataFrame:
    """Runs of uncovered slots between covered ones, per region.

    The window holds one row per covered slot of a region: bounded by the
    time span polled, not by traffic volume.
    """
    w = Window.partitionBy("region").orderBy("slot")
    s = covered_slots(kept).withColumn("next", F.lead("slot").over(w))
    n_missing = ((F.unix_seconds("next") - F.unix_seconds("slot")) / SLOT_SECONDS - 1).cast("int")
    return s.where(n_missing > 0).select(
        "region",
        (F.col("slot") + F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS")).alias("gap_start"),
        F.col("next").alias("gap_end"),
        n_missing.alias("n_missing"),
    )


def one_per_snapshot(rows: DataFrame) -> DataFrame:
    """One row per (region, date, incedent_id): the smallest positions win."""
    w = Window.partitionBy("region", "date", "incedent_id").orderBy("cluster_pos", "incident_pos")
    return (
        rows.where(F.col("incedent_id").isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .drop("__rn")
    )


def snapshot_sequence(kept: DataFrame) -> DataFrame:
    """Kept snapshots with the previous and next kept snapshot of their region."""
    w = Window.partitionBy("region").orderBy("snapshot")
    return kept.select(
        "region",
        F.col("snapshot").alias("date"),
        F.lag("snapshot").over(w).alias("prev_date"),
        F.lead("snapshot").over(w).alias("next_date"),
    )


DIFF_ATTRS = ["category", "magnitude", "delay", "description", "road"]


def snapshot_diff(rows: DataFrame, kept: DataFrame) -> DataFrame:
    seq = snapshot_sequence(kept).select("region", "date", "prev_date")
    cur = one_per_snapshot(rows).select("region", "date", "incedent_id", *DIFF_ATTRS)
    now = cur.join(seq, ["region", "date"]).withColumn("__now", F.lit(True))
    before = (
        cur.select(
            "region", F.col("date").alias("prev_date"), "incedent_id",
            *[F.col(a).alias(f"p_{a}") for a in DIFF_ATTRS],
        )
        .join(seq.where(F.col("prev_date").isNotNull()), ["region", "prev_date"])
        .withColumn("__before", F.lit(True))
    )
    both = now.join(before, ["region", "date", "prev_date", "incedent_id"], "full_outer")
    present_now = F.col("__now").isNotNull()
    present_before = F.col("__before").isNotNull()
    same = F.lit(True)
    for a in DIFF_ATTRS:
        same = same & F.col(a).eqNullSafe(F.col(f"p_{a}"))
    change = (
        F.when(present_now & ~present_before, F.lit("added"))
        .when(~present_now & present_before, F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return both.select("region", "date", "prev_date", "incedent_id", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def current_state(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Final state of every incident after merging all kept snapshots in order."""
    seq = snapshot_sequence(kept).select(
        "region", F.col("date").alias("last_seen"), F.col("next_date").alias("cleared_at")
    )
    per_incident = (
        rows.where(F.col("incedent_id").isNotNull())
        .groupBy("region", "incedent_id")
        .agg(
            F.min("date").alias("first_seen"),
            F.max("date").alias("last_seen"),
            F.max(_last_row("category", "magnitude", "delay", "estimated_end")).alias("last"),
        )
    )
    return per_incident.join(seq, ["region", "last_seen"], "left").select(
        "region",
        "incedent_id",
        F.when(F.col("cleared_at").isNull(), F.lit("active")).otherwise(F.lit("cleared")).alias("state"),
        "first_seen",
        "last_seen",
        "cleared_at",
        "last.category",
        "last.magnitude",
        "last.delay",
        F.col("last.estimated_end").alias("last_estimated_end"),
    )


def eta_accuracy(state: DataFrame) -> DataFrame:
    est = F.try_to_timestamp(
        F.concat(F.col("last_estimated_end"), F.lit(" +0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss Z")
    )
    return (
        state.where(F.col("state") == "cleared")
        .select("region", "incedent_id", est.alias("estimated_end"), "last_seen")
        .where(F.col("estimated_end").isNotNull())
        .withColumn(
            "error_seconds", F.unix_seconds("estimated_end") - F.unix_seconds("last_seen")
        )
    )


VERSION_ATTRS = ["category", "magnitude", "description", "road"]


def history_versions(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Slowly-changing history: a version per change of category, magnitude,
    description or road; the last version closes at the incident's clearing."""
    w = Window.partitionBy("region", "incedent_id").orderBy("date")
    per = one_per_snapshot(rows).select("region", "incedent_id", "date", *VERSION_ATTRS)
    same = F.lit(True)
    for a in VERSION_ATTRS:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = (
        per.withColumn("__start", (F.row_number().over(w) == 1) | ~same)
        .where("__start")
        .drop("__start")
    )
    return (
        starts.withColumn("__next", F.lead("date").over(w))
        .join(state.select("region", "incedent_id", "cleared_at"), ["region", "incedent_id"], "left")
        .select(
            "region",
            "incedent_id",
            F.col("date").alias("valid_from"),
            F.coalesce(F.col("__next"), F.col("cleared_at")).alias("valid_to"),
            *VERSION_ATTRS,
        )
    )


def approx_distinct_incidents(rows: DataFrame, kept: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct incidents per region and day from mergeable HLL sketches.

    The sketch is exact while a group is small and has about 0.8% relative
    error at ``lg_k`` 14; daily sketches can be stored and unioned for any
    longer range without rescanning rows.
    """
    days = kept.select("region", utc_day(F.col("snapshot")).alias("day")).distinct()
    est = rows.where(F.col("incedent_id").isNotNull()).groupBy(
        "region", utc_day(F.col("date")).alias("day")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("incedent_id", lg_k)).cast("double").alias("n_incidents_est"))
    return days.join(est, ["region", "day"], "left").select(
        "region", "day", F.coalesce("n_incidents_est", F.lit(0.0)).alias("n_incidents_est")
    )


def approx_delay_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of delay per category (rank error about 1/accuracy)."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("delay").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def top_roads_by_rows(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` roads with most incident rows.

    Counting is a map-side combined aggregation (one row per road per task),
    so exact counts cost about what a sketch would; they meet any error bound.
    The top-k is a distributed take-ordered.
    """
    return (
        rows.where(F.col("road").isNotNull())
        .groupBy("road")
        .agg(F.count(F.lit(1)).alias("count_est"))
        .orderBy(F.col("count_est").desc(), F.col("road").asc())
        .limit(k)
    )


def delay_length_regression(rows: DataFrame) -> DataFrame:
    """Least-squares delay ~ length per category from one pass of moments.

    ``covar_pop``/``var_pop`` are numerically stable streaming aggregates
    that merge across partitions, so this is a single partial aggregation.
    """
    x, y = F.col("length").cast("double"), F.col("delay").cast("double")
    agg = (
        rows.where(F.col("length").isNotNull() & F.col("delay").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop(x, y).alias("cxy"),
            F.var_pop(x).alias("vx"),
            F.var_pop(y).alias("vy"),
            F.avg(x).alias("mx"),
            F.avg(y).alias("my"),
        )
        .where((F.col("n") >= 2) & (F.col("vx") > 0))
    )
    slope = F.col("cxy") / F.col("vx")
    return agg.select(
        "category",
        "n",
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )
