"""Session helpers: UTC clock, adaptive execution and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.tickvault.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tickvault",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every job here expects.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration; the jobs read it from the session.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on: UTC, adaptive execution, and repeated names in nested JSON objects."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: checkpoints, archives, ledgers.

    Order of preference: ``spark.tickvault.workDir``, then the cluster's
    ``spark.checkpoint.dir``.  Only when neither is set (a local session, as
    in tests) a fresh local folder is made and recorded in both settings.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get(WORK_DIR_CONF, None) or conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"a cluster needs a shared work folder: set {CHECKPOINT_CONF} or {WORK_DIR_CONF}")
        root = tempfile.mkdtemp(prefix="tickvault-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the work root for one run of one job."""
    return join_path(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *[p.strip("/") for p in parts]])


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


_SHIPPED_CONF = "spark.tickvault.shippedPyFile"


def ship_package(spark: SparkSession) -> None:
    """Make ``tickvault`` importable in Python workers (once per session).

    The package is zipped next to the driver and handed to ``addPyFile``,
    which distributes it to every executor with the job.
    """
    if spark.conf.get(_SHIPPED_CONF, "") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tickvault-pyfiles-")
    archive = os.path.join(out_dir, "tickvault.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:  # Spark Connect sessions ship Python files as artifacts
        spark.addArtifacts(archive, pyfile=True)
    spark.conf.set(_SHIPPED_CONF, "true")
