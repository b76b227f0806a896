"""Session helpers: recommended settings and the shared folder for lineage cuts and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins from measured shuffle sizes (a broadcast
# only happens when the runtime size is under the threshold) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can reach it, so it holds checkpoints, outboxes and scratch tables. It is read
    from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/reportburst/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
