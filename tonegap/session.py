"""Session settings and the shared work folder.

Jobs that persist intermediate tables or write sinks need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; a job never invents one there.  Only a local-mode
session without the setting (tests, a laptop) gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "tonegap", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a new scratch folder, set as its
    checkpoint folder too; any other session must be configured.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="tonegap-")
        sc.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[key], "checkpoints"))
    return _LOCAL_SCRATCH[key]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job run's outputs."""
    return f"{checkpoint_root(spark)}/tonegap-work/{name}-{uuid.uuid4().hex[:12]}"
