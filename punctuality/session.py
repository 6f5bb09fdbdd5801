"""Spark settings for running the jobs on a cluster.

The jobs only use settings a session already has; this module gives the
values they are designed around, sized from the input:

- adaptive execution on, so shuffle partitions are coalesced to about
  `advisory` bytes at run time, skewed join partitions are split, and small
  join sides are broadcast only once their real size is known;
- an initial shuffle partition count of about one per `advisory` bytes of
  input (coalescing then merges what turns out small);
- scan splits of about `advisory` bytes;
- UTC as the session time zone (flight dates and delivery times are UTC).

Streaming sessions (`streaming_conf`) differ: a stateful query keeps the
shuffle partition count it first started with as its number of state
partitions, so that count follows the size of the state (days x airports,
latest revision per flight), not the input volume; and the RocksDB state
store keeps state on local disk, so it can grow beyond executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1 << 20


def cluster_conf(input_bytes: int, advisory_bytes: int = 256 * MIB, max_partitions: int = 100_000) -> dict[str, str]:
    """Settings for jobs reading about `input_bytes` of Parquet."""
    partitions = int(min(max_partitions, max(200, -(-input_bytes // advisory_bytes))))
    advisory = f"{advisory_bytes // MIB}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": advisory,
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
    }


def streaming_conf(state_partitions: int = 400) -> dict[str, str]:
    """Settings for the streaming jobs: `state_partitions` state stores kept in RocksDB."""
    return {
        "spark.sql.shuffle.partitions": str(state_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(
    app_name: str, input_bytes: int, checkpoint_dir: str | None = None, streaming: bool = False, **extra: str
) -> SparkSession:
    """A session configured by `cluster_conf` (or `streaming_conf`), plus `extra` settings.

    `checkpoint_dir` must be a folder every executor can reach (HDFS or an
    object store); the jobs keep their tables and checkpoints under it.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = streaming_conf() if streaming else cluster_conf(input_bytes)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
