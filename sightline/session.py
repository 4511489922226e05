"""Session settings every job relies on, and the shared work folder.

Jobs compute in UTC, so the session time zone is pinned before any timestamp
is read or printed. Frame messages may repeat a JSON key; like most JSON
readers the last value wins instead of rejecting the whole message.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # rows that go to Python hold images or whole texts
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need and ship the package; cheap and idempotent."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per SparkContext.

    Pandas UDFs and ``mapInPandas`` run functions of this package on the
    executors. The package's sources are zipped and added with
    ``SparkContext.addPyFile``, which distributes them to every executor.
    """
    context = spark.sparkContext
    if getattr(context, "_sightline_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="sightline-pyfiles-"), "sightline.zip")
    with zipfile.ZipFile(archive, "w") as bundle:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    bundle.write(path, os.path.relpath(path, parent))
    context.addPyFile(archive)
    context._sightline_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Read from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. Jobs that cut lineage or stage intermediate tables write below it,
    so the folder must be visible to every executor (HDFS, S3, a shared mount).
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # a single-machine session: its own scratch folder is shared by all its tasks
        found = tempfile.mkdtemp(prefix="sightline-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str, below: str | None = None) -> str:
    """A fresh, uniquely named folder for one job run, below ``below`` or the checkpoint root."""
    return f"{below or checkpoint_root(spark) + '/sightline'}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, *steps: Callable[[], object], at_once: int = 4) -> list:
    """Results of independent steps that run at the same time: small jobs of one do not leave the cluster idle.

    Returns when all have ended; the first failure is raised then.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
