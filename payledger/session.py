"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI arithmetic, UTC clocks and
# adaptive execution (runtime coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "payledger") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh temporary folder, which then becomes the setting.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="payledger-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's files."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in executor processes (once per context).

    Operators that run Python code on executors (workbook decoding) call
    this so the package travels with the job instead of having to be
    installed on every node.
    """
    import shutil

    sc = spark.sparkContext
    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (sc.applicationId, root)
    if key in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="payledger-ship-")
    archive = shutil.make_archive(
        os.path.join(staging, os.path.basename(root)), "zip", os.path.dirname(root), os.path.basename(root)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
