"""Session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for day arithmetic on timestamps, AQE for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast
# switching from measured sizes).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(largest_shuffle_bytes: int, target_partition_bytes: int = 128 * 1024 ** 2,
                 streaming_state: bool = False) -> dict[str, str]:
    """Settings for a large cluster.

    Shuffle partitions are sized so the largest shuffle (for the search log,
    the distinct-record or (text, item) aggregation) gives partitions of about
    ``target_partition_bytes``; adaptive execution coalesces the smaller
    shuffles and splits skewed ones.  ``streaming_state`` selects the RocksDB
    state store, which keeps large de-duplication state off the JVM heap.
    """
    partitions = max(200, -(-int(largest_shuffle_bytes) // int(target_partition_bytes)))
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(target_partition_bytes)),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * int(target_partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(int(target_partition_bytes)),
    }
    if streaming_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return conf


def build_session(master: str | None = None, app_name: str = "songsift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so on a
    cluster it must be a location every executor can reach (HDFS, S3, a
    shared mount).  Only a local-mode session, where the one machine is the
    whole cluster, gets a fresh temporary folder when the setting is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="songsift-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
