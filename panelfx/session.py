"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that jobs write durable intermediate results to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: ANSI SQL, UTC timestamps, adaptive
# execution with skew-join splitting, and Arrow for Python tasks.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelfx") -> SparkSession:
    """A local session with the recommended settings (tests and command line)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="panelfx-wh-"))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only when none is
    configured and the session is local (on a cluster it must be shared)."""
    value = checkpoint_dir(spark)
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "durable intermediate results on a cluster")
    value = tempfile.mkdtemp(prefix="panelfx-ckpt-")
    spark.sparkContext.setCheckpointDir(value)
    try:
        spark.conf.set("spark.checkpoint.dir", value)
    except Exception:
        pass  # some sessions refuse runtime changes of core settings; the context holds it
    return value


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    return f"{base}/panelfx/{name}/{uuid.uuid4().hex[:12]}"


def _on_store(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``; a path without a
    scheme lies on the session's default file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _on_store(spark, path)
    return fs.exists(p)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when missing)."""
    fs, p = _on_store(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers: when it is loaded
    from a source folder, a zip of it is added to the context once."""
    import zipfile
    import panelfx
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(panelfx.__file__))
    if os.path.isdir(pkg_dir):
        target = os.path.join(tempfile.mkdtemp(prefix="panelfx-pkg-"), "panelfx.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(target)
    _SHIPPED.add(key)
