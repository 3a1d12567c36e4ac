"""Session settings the jobs rely on, and where jobs keep their work files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall-clock semantics for timestamps, and
# adaptive execution so Spark coalesces small shuffles, splits skewed join
# partitions (a hot song or user can hold a large share of all rows) and
# turns joins with a small runtime side into broadcast joins.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "starloom", cores: int = 8, partitions: int = 8, work_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (UI off, UTC, adaptive); ``work_dir`` holds work files."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
    )
    if work_dir:
        builder = builder.config("spark.checkpoint.dir", work_dir)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and default outputs there, never on a
    machine-local disk.  Without that setting, a ``_starloom_work`` folder in
    the cluster's table warehouse (``spark.sql.warehouse.dir``) is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir names a shared folder")
        path = warehouse.rstrip("/") + "/_starloom_work"
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"
