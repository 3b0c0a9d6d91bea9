"""Session helpers: a sensible local session and the shared work folder.

Jobs that write intermediate or final tables (snapshots, quarantines, exported files) put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; it is only filled in here for local sessions, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "tradelake") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext checkpoint folder). A local
    session without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelake-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A folder path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{label}/{uuid.uuid4().hex}"


def large_data_conf(input_bytes: int, partition_bytes: int = 256 * 1024**2, cores: int | None = None) -> dict[str, str]:
    """Session settings for jobs over ``input_bytes`` of Parquet input.

    Shuffle partitions are sized so that each holds about ``partition_bytes`` of the input (at least
    two per core when ``cores`` is given); adaptive execution then coalesces small partitions and
    splits skewed ones at run time. File splits use the same target size.
    """
    partitions = max(1, -(-int(input_bytes) // int(partition_bytes)))
    if cores:
        partitions = max(partitions, 2 * int(cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(int(partition_bytes)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(partition_bytes)),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
