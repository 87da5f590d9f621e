"""Where jobs write their outputs and checkpoints.

Jobs that publish tables write below one root folder. The root is, in order:
the ``vigia.output.dir`` setting, else a ``vigia`` folder inside the session's
checkpoint directory (``spark.checkpoint.dir``). Only a local-mode session with neither
setting gets a fresh temporary folder, and that folder is also made the checkpoint
directory. On a cluster a missing setting is an error, because a machine-local folder
is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "vigia.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up as described above."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = _conf(spark, "spark.checkpoint.dir")
        if configured:
            # The session names the shared folder but the context has not applied it.
            sc.setCheckpointDir(configured)
        else:
            output_root(spark)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables."""
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return f"{ckpt.rstrip('/')}/vigia"
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or vigia.output.dir) to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="vigia-")
    sc.setCheckpointDir(f"{root}/checkpoints")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the output root, one per job run."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
