"""Incident feed: validate responses, keep the last per snapshot, flatten, project.

A response body is ``{"tm": {"@id": model, "poi": [entry, ...]}}``.  Entries
that carry a ``cpoi`` array are clusters whose elements are the incidents;
other entries are ignored.  The flow:

    parse_incidents      body -> VARIANT, reject reason, snapshot minute (map-side)
    replace_by_key       one accepted envelope per (region, snapshot minute)
    clusters, incidents  two ``posexplode`` generators over the kept bodies
    incident_rows        the 14 published columns, codes decoded

Everything up to the keep-last step is row-local.  Keeping the last response
per key is one shuffle on (region, snapshot minute): keys are minute-grained,
so even a region with a third of all traffic spreads over many keys.  Exact
copies of one envelope share every ordering column, so ``row_number() = 1``
also removes repeated landings without a separate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions import codes
from roadfeed.functions import json as J
from roadfeed.functions.geo import point, point_json, point_python_text
from roadfeed.functions.time import http_date, http_date_minute, utc_text
from roadfeed.operators.envelopes import complete_json

OPTIONAL_KEYS = ["d", "ed", "c", "f", "t", "l", "dl", "r"]

INCIDENT_COLUMNS = [
    "traffic_model_id", "incedent_id", "date", "location", "category", "magnitude",
    "description", "estimated_end", "cause", "from_street", "to_street", "length", "delay", "road",
]

REJECT_REASONS = ["status", "not_json", "no_tm", "no_poi", "null_cpoi", "missing_key", "bad_date"]

# One incident (a ``cpoi`` element) cast in a single pass to a struct of its
# keys.  Absent keys are SQL NULL, keys holding JSON null are variant nulls,
# and a non-object element becomes a NULL struct.
INCIDENT_STRUCT = (
    "struct<id:variant,p:struct<x:variant,y:variant>,ic:variant,ty:variant,d:variant,ed:variant,"
    "c:variant,f:variant,t:variant,l:variant,dl:variant,r:variant>"
)
POI_ENTRIES = "array<struct<id:variant,cpoi:variant>>"


def field(inc: Column, path: str) -> Column:
    """A key of a cast incident struct, e.g. ``field(inc, "p.x")``."""
    c = inc
    for part in path.split("."):
        c = c.getField(part)
    return c


def decompose(v: Column) -> Column:
    """The clusters of a parsed body, each entry of ``tm.poi`` once:
    ``struct<id, has_cpoi, incs>`` where ``incs`` holds the cast incidents
    (NULL when ``cpoi`` is not an array).  Every byte of the body is copied
    out of the variant a bounded number of times, whatever is asked later."""
    entries = F.try_variant_get(v, "$.tm.poi", POI_ENTRIES)
    return F.transform(
        entries,
        lambda e: F.struct(
            e.getField("id").alias("id"),
            (e.isNotNull() & e.getField("cpoi").isNotNull()).alias("has_cpoi"),
            F.try_variant_get(e.getField("cpoi"), "$", f"array<{INCIDENT_STRUCT}>").alias("incs"),
        ),
    )


def _incident_has_required_keys(i: Column) -> Column:
    return (
        i.isNotNull() & field(i, "id").isNotNull() & field(i, "ic").isNotNull()
        & field(i, "ty").isNotNull() & field(i, "p.x").isNotNull() & field(i, "p.y").isNotNull()
    )


def reject_reason(
    v: Column, body: Column, status: Column, date_text: Column, clusters: Column, tm: Column
) -> Column:
    """First failing check of an incident response, NULL when it is accepted.

    A key holding JSON null counts as present; wrong value types, unknown
    keys, out-of-range codes and empty arrays never reject.
    """
    cpoi_arrays = F.forall(clusters, lambda c: ~c.getField("has_cpoi") | c.getField("incs").isNotNull())
    keys_present = F.forall(
        clusters,
        lambda c: F.coalesce(F.forall(c.getField("incs"), _incident_has_required_keys), F.lit(True)),
    )
    return (
        F.when(~F.coalesce(status == 200, F.lit(False)), F.lit("status"))
        .when(~(complete_json(body, v) & J.is_object(v)), F.lit("not_json"))
        .when(tm.isNull(), F.lit("no_tm"))
        .when(tm.getField("@id").isNull() | clusters.isNull(), F.lit("no_poi"))
        .when(~cpoi_arrays, F.lit("null_cpoi"))
        .when(~keys_present, F.lit("missing_key"))
        .when(http_date(date_text).isNull(), F.lit("bad_date"))
    )


def parse_incidents(env: DataFrame) -> DataFrame:
    """Adds ``clusters`` (decomposed body), ``traffic_model_id``, ``reason``,
    ``accepted`` and ``snapshot``; drops the text body."""
    J.accept_repeated_keys(env.sparkSession)
    staged = (
        env.withColumn("v", J.parse(F.col("body")))
        .withColumn("tm", F.try_variant_get(F.col("v"), "$.tm", "struct<`@id`:variant>"))
        .withColumn("clusters", decompose(F.col("v")))
    )
    return (
        staged.withColumn(
            "reason",
            reject_reason(F.col("v"), F.col("body"), F.col("status"), F.col("http_date"), F.col("clusters"), F.col("tm")),
        )
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("snapshot", http_date_minute(F.col("http_date")))
        .withColumn("traffic_model_id", J.text(F.col("tm").getField("@id")))
        .drop("body", "v", "tm")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """One row per distinct envelope: accepted flag and first failing reason."""
    return parsed.select("envelope_id", "region", "accepted", "reason").dropDuplicates(["envelope_id"])


def accepted_bodies(parsed: DataFrame) -> DataFrame:
    """The envelopes with the clusters of rejected ones emptied, repeated landings included.

    Emptied instead of filtered: a filter on a column derived from the body would
    be pushed below the projections and parse it again.  Repeated landings are
    removed from each result by its own narrow key, so no shuffle carries bodies.
    """
    return parsed.withColumn("clusters", F.when(F.col("accepted"), F.col("clusters")))


def replace_by_key(parsed: DataFrame) -> DataFrame:
    """The accepted envelope each (region, snapshot) object finally holds.

    Aggregates only key columns: partial aggregation map-side, one narrow
    shuffle.  The winner is the latest fetched_at, then the larger id.
    """
    ok = F.col("accepted")
    return (
        parsed.groupBy("region", "snapshot")
        .agg(
            F.max(F.when(ok, F.struct("fetched_at", "envelope_id"))).alias("k"),
            F.size(F.collect_set(F.when(ok, F.col("envelope_id")))).cast("bigint").alias("n_candidates"),
        )
        .where(F.col("k").isNotNull())
        .select("region", "snapshot", "k.envelope_id", "k.fetched_at", "n_candidates")
    )


def kept_envelopes(parsed: DataFrame) -> DataFrame:
    """Full rows (with parsed body) of the envelopes chosen by :func:`replace_by_key`."""
    w = Window.partitionBy("region", "snapshot").orderBy(
        F.col("accepted").desc(), F.col("fetched_at").desc(), F.col("envelope_id").desc()
    )
    return (
        parsed.withColumn("__rn", F.row_number().over(w))
        .where((F.col("__rn") == 1) & F.col("accepted"))
        .drop("__rn")
    )


def clusters(envs: DataFrame) -> DataFrame:
    """One row per ``poi`` entry that has key ``cpoi``; ``cluster_pos`` counts every entry."""
    keep = [c for c in envs.columns if c != "clusters"]
    # The outer form makes Spark add no emptiness filter, which would parse the body again.
    return envs.select(*keep, F.posexplode_outer("clusters").alias("cluster_pos", "cluster")).where(
        F.col("cluster.has_cpoi")
    )


def cluster_rows(envs: DataFrame) -> DataFrame:
    return clusters(envs).select(
        "envelope_id",
        "cluster_pos",
        J.text(F.col("cluster.id")).alias("cluster_id"),
        F.coalesce(F.size("cluster.incs"), F.lit(0)).cast("int").alias("n_incidents"),
    ).dropDuplicates(["envelope_id", "cluster_pos"])


def incidents(envs: DataFrame) -> DataFrame:
    """One row per element of every cluster's ``cpoi``: column ``inc`` holds the cast element."""
    c = clusters(envs)
    keep = [x for x in c.columns if x != "cluster"]
    return c.select(*keep, F.posexplode_outer("cluster.incs").alias("incident_pos", "inc")).where(
        F.col("incident_pos").isNotNull()
    )


def _field(name: str) -> Column:
    return field(F.col("inc"), name)


def incident_location(inc: Column) -> Column:
    return point(J.number(field(inc, "p.x")), J.number(field(inc, "p.y")))


def incident_columns(inc: Column) -> dict[str, Column]:
    """The published incident columns computed from one cast ``cpoi`` element."""
    def f(k: str) -> Column:
        return field(inc, k)

    return {
        "incedent_id": J.text(f("id")),
        "location": incident_location(inc),
        "category": codes.category(f("ic")),
        "magnitude": codes.magnitude(f("ty")),
        "description": J.text(f("d")),
        "estimated_end": J.text(f("ed")),
        "cause": J.text(f("c")),
        "from_street": J.text(f("f")),
        "to_street": J.text(f("t")),
        "length": J.integral(f("l")),
        "delay": J.integral(f("dl")),
        "road": J.text(f("r")),
    }


def incident_rows(kept: DataFrame) -> DataFrame:
    """The 14 published columns for every incident of every kept snapshot.

    ``kept`` is the output of :func:`kept_envelopes` (or any parsed envelopes).
    """
    return _published(incidents(kept))


def snapshot_entries(kept: DataFrame) -> DataFrame:
    """The rows of :func:`incident_rows` with their response, and rows without
    ``incident_pos`` for the entries and snapshots that hold no incident: one pass
    yields rows and snapshots."""
    response = ["region", "snapshot", "traffic_model_id", "fetched_at", "envelope_id"]
    entries = kept.select(
        *response, F.posexplode_outer("clusters").alias("cluster_pos", "cluster")
    )
    incs = F.posexplode_outer(F.when(F.col("cluster.has_cpoi"), F.col("cluster.incs")))
    return _published(
        entries.select(*response, "cluster_pos", incs.alias("incident_pos", "inc")), "fetched_at", "envelope_id"
    )


def _published(incs: DataFrame, *more: str) -> DataFrame:
    cols = incident_columns(F.col("inc"))
    return incs.select(
        "region",
        "traffic_model_id",
        cols["incedent_id"].alias("incedent_id"),
        F.col("snapshot").alias("date"),
        *[cols[k].alias(k) for k in INCIDENT_COLUMNS[3:]],
        "cluster_pos",
        "incident_pos",
        *more,
    )


INCIDENT_PLACE = ["envelope_id", "cluster_pos", "incident_pos"]


def flatten(accepted: DataFrame) -> DataFrame:
    return incidents(accepted).select(
        "envelope_id",
        "cluster_pos",
        "incident_pos",
        J.text(_field("id")).alias("incident_id"),
        "traffic_model_id",
    ).dropDuplicates(INCIDENT_PLACE)


def decoded(accepted: DataFrame, what: str) -> DataFrame:
    decode = codes.category if what == "category" else codes.magnitude
    code = "ic" if what == "category" else "ty"
    return incidents(accepted).select(
        *INCIDENT_PLACE, decode(_field(code)).alias(what)
    ).dropDuplicates(INCIDENT_PLACE)


def points(accepted: DataFrame, compat: bool = False) -> DataFrame:
    x, y = J.number(_field("p.x")), J.number(_field("p.y"))
    loc = point(x, y)
    text = point_python_text(x, y) if compat else point_json(loc)
    return incidents(accepted).select(
        *INCIDENT_PLACE, loc.alias("location"), text.alias("location_json")
    ).dropDuplicates(INCIDENT_PLACE)


def optional_field_profile(accepted: DataFrame) -> DataFrame:
    """How often each optional key is absent, JSON null, empty text or a value.

    Each incident is reduced to one word per key before repeated landings are
    removed; then one global aggregation and an 8-row unpivot.
    """
    def kind(x: Column) -> Column:
        return (
            F.when(x.isNull(), F.lit("absent"))
            .when(J.is_json_null(x), F.lit("null"))
            .when(J.is_text(x) & (F.try_variant_get(x, "$", "string") == F.lit("")), F.lit("empty"))
            .otherwise(F.lit("value"))
        )

    kinds = incidents(accepted).select(
        *INCIDENT_PLACE, *[kind(_field(k)).alias(k) for k in OPTIONAL_KEYS]
    ).dropDuplicates(INCIDENT_PLACE)
    totals = kinds.agg(*[
        F.count_if(F.col(k) == what).alias(f"{k}__{what}") if what != "total" else F.count(k).alias(f"{k}__total")
        for k in OPTIONAL_KEYS for what in ("absent", "null", "empty", "total")
    ])
    stack = ", ".join(
        f"'{k}', `{k}__absent`, `{k}__null`, `{k}__empty`, `{k}__total`" for k in OPTIONAL_KEYS
    )
    out = totals.selectExpr(
        f"stack({len(OPTIONAL_KEYS)}, {stack}) as (field, n_absent, n_null, n_empty, n_total)"
    )
    z = F.lit(0).cast("bigint")
    return out.select(
        "field",
        F.coalesce("n_absent", z).alias("n_absent"),
        F.coalesce("n_null", z).alias("n_null"),
        F.coalesce("n_empty", z).alias("n_empty"),
        (
            F.coalesce("n_total", z) - F.coalesce("n_absent", z) - F.coalesce("n_null", z)
            - F.coalesce("n_empty", z)
        ).alias("n_value"),
    )


def snapshot_minutes(env: DataFrame) -> DataFrame:
    """Snapshot minute named by each distinct envelope's Date header (any status)."""
    snap = http_date_minute(F.col("http_date"))
    return (
        env.where(F.col("http_date").isNotNull())
        .select("envelope_id", snap.alias("snapshot"))
        .dropDuplicates(["envelope_id"])
        .select("envelope_id", "snapshot", utc_text(F.col("snapshot")).alias("snapshot_text"))
    )
