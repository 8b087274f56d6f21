"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock timestamps are handled in UTC, AQE
# re-plans joins and partition counts from runtime sizes, and skewed join
# partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Jobs run unattended; no web UI is served.
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading tens of terabytes: many
# shuffle partitions that AQE coalesces to ~256 MB each, input splits of the
# same size, and skew handling for partitions five times the median.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and the table writers keep their
    work there, so it must be a folder every executor can reach. Where the
    session names none, a folder of this application under the session's
    warehouse folder is used.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # Executors share the warehouse folder with this process.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/checkpoints-{sc.applicationId}"
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder
