"""Session helpers: building a session for command-line use and finding shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from homesale.sources.storage import remove_folder

# Settings that suit these jobs on any cluster size: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "homesale",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings; existing sessions are reused."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: work files have to live on storage that every
    executor and a restarted driver can reach. Only a local session without the setting gets
    a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="homesale-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_removed_later: list[list[str]] = []


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's files."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    for folders in _removed_later[-1:]:
        folders.append(path)
    return path


@contextmanager
def passing_work_files(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that were made inside the ``with`` block when it ends.

    Tables read from them are of no use afterwards, so a job has to write its results before.
    """
    _removed_later.append([])
    try:
        yield
    finally:
        for path in _removed_later.pop():
            remove_folder(spark, path)
