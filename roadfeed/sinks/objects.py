"""Keyed object export: one compressed object per key, written by executors.

Spark's file writers name their own part files, but the feeds publish one
object per snapshot at a fixed name.  Rows carrying ``object_key`` and the
full object ``content`` are written by a ``mapInPandas`` task each: gzip with
a fixed header timestamp (identical bytes on every rerun), written to a
temporary name and moved into place, so a retried or speculative task
simply rewrites the same object.  Content for one object is bounded by one
API response, never by a whole table.

Any filesystem ``pyarrow.fs`` resolves (local paths, ``s3://``, ``gs://``,
``hdfs://``) works as the root.
"""

from __future__ import annotations

import gzip
import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from roadfeed.functions.text import WEATHER_OBJECT_DIR
from roadfeed.sinks.tables import qualified

READ_AT_ONCE = 100  # objects whose texts a task holds together


def filesystem(root: str):
    from pyarrow import fs as pafs

    # Spark names S3 s3a:// (or s3n://); a path without a scheme, or file:/..., is a local one.
    uri = re.sub(r"^s3[an]://", "s3://", root)
    if "://" not in uri:
        uri = "file://" + os.path.abspath(uri.removeprefix("file:"))
    return pafs.FileSystem.from_uri(uri)


def write_object(root: str, key: str, content: str) -> int:
    """Gzip ``content`` and put it at ``root/key``, replacing any existing object."""
    fs, base = filesystem(root)
    path = f"{base.rstrip('/')}/{key}"
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    data = gzip.compress(content.encode("utf-8"), compresslevel=9, mtime=0)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp, compression=None) as out:
        out.write(data)
    fs.move(tmp, path)
    return len(data)


def read_object(root: str, key: str) -> str:
    fs, base = filesystem(root)
    with fs.open_input_stream(f"{base.rstrip('/')}/{key}", compression=None) as f:
        return gzip.decompress(f.read()).decode("utf-8")


def export(df: DataFrame, root: str, report_path: str) -> DataFrame:
    """Write every row's ``content`` to ``root/object_key``.

    Returns the report (every column of ``df`` except ``content``, plus the
    compressed size), persisted at ``report_path`` so the export runs once.
    """
    keep = [c for c in df.columns if c != "content"]
    root = qualified(df.sparkSession, root)  # without a scheme, each task would take its own machine's disk
    report_schema = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keep
    ) + ", n_bytes bigint"

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes = [write_object(root, k, c) for k, c in zip(pdf["object_key"], pdf["content"])]
            out = pdf[keep].copy()
            out["n_bytes"] = sizes
            yield out

    df.mapInPandas(write_partition, report_schema).write.mode("overwrite").parquet(report_path)
    return df.sparkSession.read.parquet(report_path)


def remove_own(keys: DataFrame, root: str) -> None:
    """Remove the objects at ``root`` that ``object_key`` names, if they are there.

    Only for objects that the calling job wrote itself in the same run.
    """
    root = qualified(keys.sparkSession, root)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, base = filesystem(root)
        for batch in batches:
            for key in batch["object_key"]:
                path = f"{base.rstrip('/')}/{key}"
                if fs.get_file_info(path).type == pafs.FileType.File:
                    fs.delete_file(path)
            yield pd.DataFrame({"n": [len(batch)]})

    keys.mapInPandas(remove, "n long").agg({"n": "sum"}).collect()


def _folders(fs, base: str, folder: str) -> Iterator[str]:
    """Folders to list one by one: each region's and each city's."""
    from pyarrow import fs as pafs

    shared = {"", "traffic", WEATHER_OBJECT_DIR.rstrip("/")}
    for found in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True)):
        if found.type == pafs.FileType.Directory:
            name = found.path[len(base) + 1 :]
            yield from _folders(fs, base, name) if name in shared else [name]


def stored_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ``object_key`` of every file at ``root``; tasks list a region's or city's folder each."""
    root = qualified(spark, root)

    def folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            fs, base = filesystem(root)
            for folder in _folders(fs, base.rstrip("/"), ""):
                yield pd.DataFrame({"folder": [folder]})

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, base = filesystem(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch["folder"]:
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=True))
                yield pd.DataFrame({"object_key": [i.path[len(base) + 1 :] for i in found if i.type == pafs.FileType.File]}, dtype=object)

    return spark.range(1).mapInPandas(folders, "folder string").repartition("folder").mapInPandas(keys, "object_key string")


def contents(keys: DataFrame, root: str) -> DataFrame:
    """``object_key, content`` of the objects that ``object_key`` names; a damaged one fails the read."""
    root = qualified(keys.sparkSession, root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        for batch in batches:
            for start in range(0, len(batch), READ_AT_ONCE):
                texts, some = [], batch["object_key"].iloc[start : start + READ_AT_ONCE]
                for key in some:
                    with fs.open_input_stream(f"{base.rstrip('/')}/{key}", compression=None) as stored:
                        data = stored.read()
                    texts.append((gzip.decompress(data) if key.endswith(".gz") else data).decode("utf-8"))
                yield pd.DataFrame({"object_key": some.to_numpy(), "content": texts})

    return keys.select("object_key").mapInPandas(read, "object_key string, content string")


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Keys under ``root`` (driver-side listing, for checks and small reports)."""
    from pyarrow import fs as pafs

    fs, base = filesystem(root)
    sel = pafs.FileSelector(f"{base.rstrip('/')}/{prefix}".rstrip("/"), recursive=True, allow_not_found=True)
    n = len(base.rstrip("/")) + 1
    return sorted(i.path[n:] for i in fs.get_file_info(sel) if i.type == pafs.FileType.File)
