"""Session settings and the shared scratch location.

Jobs that write intermediate tables, checkpoints or new table versions put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage every executor can reach; the library never falls back to a
machine-local temporary folder there.  Only a local-mode session without the
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "strata", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with UTC time, adaptive execution and skew splitting on, and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    A cluster session must name ``spark.checkpoint.dir``; a local session
    without it gets a fresh private folder so tests run anywhere.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running strata jobs")
        root = tempfile.mkdtemp(prefix="strata-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/strata-work/{name}-{uuid.uuid4().hex[:12]}"
    if (local := local_path(path)) is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The file-system form of a plain path or a ``file:`` URI; None for any other store."""
    if path.startswith("file:"):
        return "/" + path.removeprefix("file:").lstrip("/")
    return None if "://" in path else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Jobs whose tasks run Python (grouped pandas state) need it on every
    executor.  On a cluster, submit the package with ``--py-files``; in a local
    session it is zipped once per application into the checkpoint folder and
    added to the session.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or local_path(checkpoint_root(spark)) is None:
        return
    import strata

    package_dir = os.path.dirname(os.path.abspath(strata.__file__))
    target = local_path(scratch_dir(spark, "pyfiles"))
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(f"{target}/strata", "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir="strata")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
