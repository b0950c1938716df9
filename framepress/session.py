"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "framepress") -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive execution (coalescing toward 256 MB partitions
    and skew-join splitting), 256 MB input splits, the RocksDB state store for
    streams (their de-duplication state grows with the number of files),
    Arrow for pandas UDFs, no speculative re-execution (some jobs call
    external services) and no web UI.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.speculation", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish intermediate tables write below it, so
    every executor sees the same files. When the setting is absent on a
    local-mode session (tests, a laptop) a private folder is created and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="framepress-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared work root for one run."""
    return f"{shared_work_root(spark)}/runs/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_work_root(spark), "checkpoints"))


_SHIPPED: dict[tuple[str, str], str] = {}


def ship_packages(spark: SparkSession, packages: list[str]) -> None:
    """Send importable Python packages to the executors with ``addPyFile``.

    Needed when the package is not installed on the executors (a notebook, a
    checkout used in place). Each package is sent once per application.
    """
    import importlib
    import zipfile

    app = spark.sparkContext.applicationId
    for name in packages:
        if (app, name) in _SHIPPED:
            continue
        pkg_dir = os.path.dirname(importlib.import_module(name).__file__)
        parent = os.path.dirname(pkg_dir)
        target = os.path.join(tempfile.mkdtemp(prefix="framepress-ship-"), f"{name.replace('.', '_')}.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(target)
        _SHIPPED[(app, name)] = target
