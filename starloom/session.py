"""Session helpers: time zone pinning and shared work folders.

All calendar parts in this library are UTC, so every builder that derives
hours, days or weeks pins the session time zone first.

Jobs that must materialise intermediate state (a stored table that a later
batch merges into, a query-first table laid out for lookups) write it under
the shared folder the cluster names in ``spark.checkpoint.dir``. Each run
takes a fresh, uniquely named subfolder, so concurrent or repeated runs
never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_CONF = "spark.sql.session.timeZone"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (calendar parts are defined in UTC)."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpointing at the shared folder if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/starloom/rdd-checkpoints")


# Target bytes per task for scans and shuffles: large enough to amortise
# task overhead, small enough to sort and aggregate without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for ``input_bytes`` of input on ``total_cores``.

    Shuffle partitions start at about one per 256 MB of input (at least two
    waves of the cluster's cores); adaptive execution then merges small
    partitions and splits skewed ones at run time, so the number only needs
    to be large enough, not exact.
    """
    partitions = max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.session.timeZone": "UTC",
    }
