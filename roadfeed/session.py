"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "roadfeed") -> SparkSession:
    """A local session configured like the production jobs: UTC, AQE, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ROADFEED_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from the session's ``spark.checkpoint.dir`` (or a folder already
    given to ``setCheckpointDir``).  A session on a ``local`` master, whose
    tasks all share this machine's disk, gets a fresh temporary folder when
    neither is set; on a cluster the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="roadfeed-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/roadfeed/{name}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, name: str) -> str:
    """A stable folder under the work root for a job whose objects are replaced in place."""
    return f"{work_root(spark)}/roadfeed/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the work root and read back.

    Cuts the lineage like a checkpoint, but in columnar files whose size Spark
    knows, so later joins broadcast the table only when it is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
