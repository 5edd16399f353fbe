"""Session settings and the shared work folder that jobs write tables and checkpoints to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "salesledger", **conf: str) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and set; on a cluster an absent setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder of the cluster")
        root = tempfile.mkdtemp(prefix="salesledger-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Cut a long lineage by writing ``df`` to the shared checkpoint folder (reliable, not executor-local).

    Used before iterative work, such as model fitting, that would otherwise
    recompute the whole upstream plan on every pass.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Sets ``key`` for what starts inside the block; streaming queries keep the settings they started with."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
