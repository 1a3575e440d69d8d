"""Session helpers and the shared folders that jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

TABLES_DIR_CONF = "spark.lineweave.tablesDir"


def build_session(app_name: str = "lineweave", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partition counts and join strategies adapt at run time,
    and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _strip(path: str) -> str:
    return path.rstrip("/")


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged writes.

    It is the session's checkpoint directory. Where none is configured, a
    local session uses a folder under the warehouse directory; a cluster must have one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            current = _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/_lineweave_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return _strip(current)


def fresh_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the scratch folder, for one staged write."""
    return f"{scratch_dir(spark)}/lineweave-{label}-{uuid.uuid4().hex}"


def tables_dir(spark: SparkSession) -> str:
    """Where jobs write their result tables.

    ``spark.lineweave.tablesDir`` when set, else a folder in the warehouse directory.
    """
    configured = spark.conf.get(TABLES_DIR_CONF, None)
    if configured:
        return _strip(configured)
    return _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/lineweave"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/{name}"


def input_id(data_dir: str) -> str:
    """A short stable name for an input folder, for state that belongs to that input."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
