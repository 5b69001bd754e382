"""Session settings and the shared folder where jobs keep state.

Jobs that persist something (models, upsert tables, stream checkpoints, typed copies) write
under the cluster's checkpoint folder, ``spark.checkpoint.dir``, which on a cluster names
shared storage that outlives any executor. When it is unset the session's warehouse folder
is used instead, unless that is a local folder on a cluster, which is an error.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_SUBDIR = "heatkit"


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``{spark.checkpoint.dir}/heatkit``, else
    ``{spark.sql.warehouse.dir}/heatkit_state``. Both are stable across sessions, so a later
    session finds what an earlier one stored (unlike the context's RDD checkpoint folder, which
    gets a fresh random subfolder per context)."""
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return f"{ckpt.rstrip('/')}/{STATE_SUBDIR}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    one_machine = spark.sparkContext.master.split("[")[0] == "local"
    if not one_machine and warehouse.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return f"{warehouse.rstrip('/')}/{STATE_SUBDIR}_state"


def state_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([state_root(spark), *parts])


def new_run_dir(base: str) -> str:
    """A folder name under ``base`` that no earlier run used: writes go to fresh folders, so a
    job never overwrites or deletes output it did not create in the same run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` usable: sets the context's checkpoint folder from
    ``spark.checkpoint.dir`` (or the state root) when it is not set yet."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or state_path(spark, "rdd_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def build_session(app_name: str = "heatkit", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume: adaptive execution with skew-join
    handling, and no UI server."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the checkpoint folder and returns a DataFrame that reads it.

    For an intermediate table that several parts of one plan read with different column
    selections: column pruning makes those parts different plans, so the work under them would
    otherwise run once per part."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
