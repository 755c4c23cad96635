"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution with
# skew-join splitting, and Arrow batches for the few pandas functions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (runtime SQL confs only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("waiverwire")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (a shared
    file system every executor can reach); a machine-local folder would lose data
    when an executor goes away, so a cluster session without the setting fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="waiverwire-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for tables a job writes."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python on executors call this; it zips the package on the
    driver and hands it to ``SparkContext.addPyFile``, the programmatic form of
    ``--py-files``. Workers that can already import the package are unaffected.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="waiverwire-pyfiles-")
    archive = os.path.join(out_dir, "waiverwire.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def write_step(df, path: str):
    """Write ``df`` as Parquet to ``path``, free the shuffles this took, and read it back.

    A long job would otherwise keep the shuffle files of all its steps on the executors'
    disks. Files that turn out to be needed again are recomputed by Spark.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage of an intermediate that several branches of a job read:
    one pass computes it, the file survives the loss of executors, and the
    re-read carries real size statistics for adaptive planning.
    """
    return write_step(df, work_dir(df.sparkSession, name))


def spread(df):
    """Give a Python-heavy stage at least one partition per core.

    Large inputs arrive split into many partitions and pass through unchanged;
    a small input read as one split (a single file) is spread by a round-robin
    shuffle so the parse does not run in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
