"""Fetch jobs: send feed requests from executors and land the responses as envelopes.

Requests are rows (see :func:`roadfeed.operators.cities.requests`); the
number of partitions bounds how many requests run at once.  Each task sends
its requests one by one through a *transport* -- a callable taking the full
URL and returning a :class:`Response` -- with a timeout, and again until it is
answered with status 200 or has no retries left.  The API key is read on the executor
from an environment variable, substituted into the URL only when sending,
and removed from any error text before a row is produced, so it never
reaches a column, a log line or the landing table.

Fetching is a side effect: the landed envelopes are written once, by a single
action, and every later step reads the written table.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from roadfeed.functions.text import FORECAST_KEY_PATTERN, INCIDENT_KEY_PATTERN, KEY_PLACEHOLDER, REDACTED


@dataclass
class Response:
    status: int | None
    body: str | None = None
    date: str | None = None
    error: str | None = None


Transport = Callable[[str], Response]


def http_transport(timeout: float = 10.0) -> Transport:
    """Plain HTTPS GET with a timeout; HTTP errors become responses, not exceptions."""

    def send(url: str, poll_at: datetime | None = None) -> Response:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return Response(r.status, r.read().decode("utf-8"), r.headers.get("Date"))
        except urllib.error.HTTPError as e:
            return Response(e.code, None, e.headers.get("Date") if e.headers else None,
                            f"{e.code} Error: {e.reason} for url: {url}")
        except (TimeoutError, urllib.error.URLError, OSError) as e:
            return Response(None, None, None, f"Request failed for url: {url}: {e}")

    return send


def _redact(text: str | None, key: str | None) -> str | None:
    import re

    if text is None:
        return None
    text = re.sub(INCIDENT_KEY_PATTERN, r"\g<1>" + REDACTED, text)
    text = re.sub(FORECAST_KEY_PATTERN, r"\g<1>" + REDACTED, text)
    return text.replace(key, REDACTED) if key else text


MOST_TASKS = 1 << 9  # for each feed


def landing_ids(task: int) -> Callable[[datetime], int]:
    """Ids that grow with time and never repeat: milliseconds since the epoch, 12 bits
    that count within one (running on into the next when they are used up), the task.
    Tasks that run at the same time, of either feed, need different numbers below 1,024."""
    last = 0

    def new(fetched_at: datetime) -> int:
        nonlocal last
        last = max(last + 1, int(fetched_at.timestamp() * 1000) << 12)
        return last << 10 | task

    return new


def send_with_retries(
    transport: Transport, url: str, retries: int, backoff_seconds: float
) -> tuple[Response, datetime, int]:
    """The last response, when its request was sent, and how many were sent."""
    attempt = 0
    while True:
        fetched_at = datetime.now(timezone.utc)
        resp = transport(url)
        if attempt >= retries or resp.status == 200:
            return resp, fetched_at, attempt + 1
        attempt += 1
        time.sleep(backoff_seconds * attempt)


def require_keys(
    spark: SparkSession, names: list[str], transport_factory: Callable[[], Transport] | None = None, tasks: int = 8
) -> None:
    """Fail before any request is sent when an executor lacks one of the keys.

    A transport is made first, as a factory may be what provides them.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if transport_factory:
            transport_factory()
        if missing := [name for name in names if not os.environ.get(name)]:
            raise ValueError(f"no request is sent: {', '.join(missing)} not set on this executor")
        yield from batches

    spark.range(0, tasks, 1, tasks).mapInPandas(check, "id long").count()


def fetch(
    requests: DataFrame,
    feed: str,
    key_env: str,
    transport_factory: Callable[[], Transport] | None = None,
    concurrency: int = 8,
    retries: int = 2,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Send every request and return one envelope row per request (lazy: write it once).

    ``requests`` has ``target``, ``path`` and ``params`` (with ``{KEY}``
    placeholders).  Incident envelopes carry ``region`` and ``http_date``;
    forecast envelopes carry ``city``.  ``path`` and ``attempts`` tell which request
    an envelope answers and how often it was sent.  Where the requests have a ``poll_at``,
    the envelopes keep it and the transport is given it as well.
    """
    if not 0 < concurrency <= MOST_TASKS:
        raise ValueError(f"concurrency must be between 1 and {MOST_TASKS}")
    factory = transport_factory or http_transport
    incident = feed == "incident"
    schema = (
        "envelope_id bigint, region string, fetched_at timestamp, status int, error string, http_date string, body string, path string, attempts int"
        if incident
        else "envelope_id bigint, city string, fetched_at timestamp, status int, error string, body string, path string, attempts int"
    )
    polled = "poll_at" in requests.columns
    if polled:
        schema += ", poll_at timestamp"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = factory()
        key = os.environ.get(key_env)
        if not key:
            raise ValueError(f"no request is sent: {key_env} is not set on this executor")
        new_id = landing_ids(2 * TaskContext.get().partitionId() + incident)
        for pdf in batches:
            out = []
            times = pdf["poll_at"].dt.tz_localize("UTC") if polled else [None] * len(pdf)
            for target, path, params, poll_at in zip(pdf["target"], pdf["path"], pdf["params"], times):
                url = path if params is None else f"{path}?{params}"
                resp, fetched_at, attempts = send_with_retries(
                    partial(transport, poll_at=poll_at) if polled else transport,
                    url.replace(KEY_PLACEHOLDER, key), retries, backoff_seconds,
                )
                row = {
                    "envelope_id": new_id(fetched_at),
                    ("region" if incident else "city"): target,
                    "fetched_at": pd.Timestamp(fetched_at),
                    "status": resp.status,
                    "error": _redact(resp.error, key),
                    "body": resp.body,
                    "path": path,
                    "attempts": attempts,
                    "poll_at": poll_at,
                }
                if incident:
                    row["http_date"] = resp.date
                out.append(row)
            cols = [c.split()[0] for c in schema.split(", ")]
            yield pd.DataFrame(out, columns=cols).astype({"status": "Int32"})

    return requests.repartition(concurrency).mapInPandas(run, schema)


def land(envelopes: DataFrame, path: str) -> DataFrame:
    """Write fetched envelopes once (append) and return the landed table."""
    envelopes.write.mode("append").parquet(path)
    return envelopes.sparkSession.read.parquet(path)
