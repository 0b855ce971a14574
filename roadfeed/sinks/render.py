"""Object contents rendered with native expressions, one object per kept response.

A snapshot object holds exactly one kept response, so its whole content is a
per-row expression over that response's parsed body: higher-order
``transform``/``filter`` walk the clusters and incidents in order, and no
shuffle is needed to regroup rows per object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.geo import point, point_json, point_python_text
from roadfeed.functions.time import utc_text
from roadfeed.operators import incidents as I
from roadfeed.operators import weather as W

CRLF = "\r\n"
INCIDENT_HEADER = ",".join(I.INCIDENT_COLUMNS)

JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def csv_field(c: Column) -> Column:
    """One CSV field: NULL is empty; a field holding a comma, quote or line break
    is quoted with inner quotes doubled; everything else is written as is."""
    s = c.cast("string")
    special = s.contains(",") | s.contains('"') | s.contains("\n") | s.contains("\r")
    return (
        F.when(s.isNull(), F.lit(""))
        .when(special, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"')))
        .otherwise(s)
    )


def flat_incidents(clusters: Column) -> Column:
    """All cast incidents of a response with their positions, in order:
    ``array<struct<cluster_pos, incident_pos, inc>>`` (a restructuring only;
    no field is evaluated here)."""
    per_cluster = F.transform(
        clusters,
        lambda c, cp: F.when(
            c.getField("has_cpoi"),
            F.transform(
                c.getField("incs"),
                lambda i, ip: F.struct(cp.alias("cluster_pos"), ip.alias("incident_pos"), i.alias("inc")),
            ),
        ),
    )
    return F.flatten(F.filter(per_cluster, lambda a: a.isNotNull()))


def _incident_rows_outer(kept: DataFrame) -> DataFrame:
    """One row per incident of each kept response, plus one row with NULL
    ``k`` for a response without incidents (so empty snapshots survive)."""
    return kept.select(
        "region", "snapshot", "envelope_id", "traffic_model_id",
        F.posexplode_outer(flat_incidents(F.col("clusters"))).alias("k", "x"),
    ).select(
        "region", "snapshot", "envelope_id", "traffic_model_id", "k",
        F.col("x.cluster_pos").cast("int").alias("cluster_pos"),
        F.col("x.incident_pos").cast("int").alias("incident_pos"),
        F.col("x.inc").alias("inc"),
    )


def _regroup(rows: DataFrame, value: Column, name: str, *more: Column) -> DataFrame:
    """Per (region, snapshot), the non-NULL ``value``s ordered by ``k``.

    ``rows`` come from kept responses, already partitioned by (region,
    snapshot), so the aggregation needs no further shuffle; one group is one
    API response, so its size is bounded.
    """
    return rows.groupBy("region", "snapshot").agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("k").isNotNull(), F.struct(F.col("k"), value.alias("v"))))),
            lambda x: x.getField("v"),
        ).alias(name),
        *more,
    )


def incident_csv_objects(kept: DataFrame, compat: bool = False) -> DataFrame:
    """``region, snapshot, envelope_id, content, n_rows``: the CSV object of every kept response.

    ``compat`` writes locations in the earlier single-quoted form.

    Fields are computed in one projection and quoted from those columns in
    the next (whole-stage code generation, each field evaluated once).
    """
    rows = _incident_rows_outer(kept)
    cols = I.incident_columns(F.col("inc"))
    place = cols["location"].getField("coordinates")
    fields = [
        F.col("traffic_model_id"),
        cols["incedent_id"],
        utc_text(F.col("snapshot")),
        point_python_text(place[0], place[1]) if compat else point_json(cols["location"]),
        *[cols[k] for k in I.INCIDENT_COLUMNS[4:]],
    ]
    staged = rows.select("region", "snapshot", "envelope_id", "k", *[f.cast("string").alias(f"f{i}") for i, f in enumerate(fields)])
    line = F.concat_ws(",", *[csv_field(F.col(f"f{i}")) for i in range(len(fields))])
    grouped = _regroup(staged, line, "lines", F.max("envelope_id").alias("envelope_id"))
    return grouped.select(
        "region",
        "snapshot",
        "envelope_id",
        F.concat(
            F.lit(INCIDENT_HEADER + CRLF),
            F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit(CRLF))), ""),
        ).alias("content"),
        F.size("lines").cast("bigint").alias("n_rows"),
    )


def incident_snapshot_records(kept: DataFrame) -> DataFrame:
    """``region, snapshot, rows``: the published rows of each kept response,
    nested as one array per snapshot (empty for an empty snapshot)."""
    rows = _incident_rows_outer(kept)
    cols = I.incident_columns(F.col("inc"))
    staged = rows.select(
        "region", "snapshot", "k",
        F.struct(
            F.col("region"), F.col("traffic_model_id"), cols["incedent_id"].alias("incedent_id"),
            F.col("snapshot").alias("date"), *[cols[k].alias(k) for k in I.INCIDENT_COLUMNS[3:]],
            F.col("cluster_pos"), F.col("incident_pos"),
        ).alias("r"),
    )
    return _regroup(staged, F.col("r"), "rows")


def current_json(v: Column, ts: Column) -> Column:
    """The current-conditions object: observation fields, nulls kept, location as JSON text."""
    def cur(k: str) -> Column:
        return J.node(v, f"$.currently.{k}")

    loc = point_json(point(J.number(J.node(v, "$.longitude")), J.number(J.node(v, "$.latitude"))))
    fields = [
        ts.alias("ts"),
        J.string_only(J.node(v, "$.timezone")).alias("timezone"),
        loc.alias("location"),
        J.string_only(cur("summary")).alias("summary"),
    ] + [reader(cur(key)).alias(name) for name, key, reader in W.MEASURES]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def alert_lines(v: Column) -> Column:
    lon, lat = J.number(J.node(v, "$.longitude")), J.number(J.node(v, "$.latitude"))

    def line(a: Column) -> Column:
        f = W.alert_fields(a, lon, lat)
        return F.to_json(
            F.struct(
                point_json(f["location"]).alias("location"), f["ts"].alias("ts"),
                f["expires"].alias("expires"), f["title"].alias("title"),
                f["description"].alias("description"), f["uri"].alias("uri"),
            ),
            JSON_OPTIONS,
        )

    return F.transform(W.live_alerts(v), line)
