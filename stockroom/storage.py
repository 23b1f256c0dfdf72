"""Where jobs keep the tables, checkpoints and stream state they write.

Everything a job stores lives below the shared folder named by the session's
``spark.checkpoint.dir`` setting, so that every executor sees it and a lost
executor does not lose it. A local session without the setting gets a fresh
folder, registered as its checkpoint directory; on a cluster that is an error.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """The shared folder jobs write below."""
    root = spark.sparkContext.getConf().get(_ROOT_KEY, None) or spark.conf.get(_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError(f"set {_ROOT_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="stockroom-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def source_tag(source: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    normal = os.path.abspath(source) if "://" not in source else source
    return hashlib.sha1(normal.encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Folder for one job's output over one input folder.

    The library version is part of the path, so a resumed backfill or a
    restarted stream only ever continues work written by the same release.
    """
    from stockroom import __version__

    return "/".join([storage_root(spark), "stockroom", __version__, job, source_tag(source), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()
