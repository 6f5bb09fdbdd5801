"""Cluster settings scale with the input and keep streaming state partitions fixed."""

from punctuality.session import cluster_conf, streaming_conf


def test_shuffle_partitions_follow_input_size():
    assert cluster_conf(1 << 30)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_conf(100 << 40)["spark.sql.shuffle.partitions"] == "100000"
    assert cluster_conf(10 << 40)["spark.sql.shuffle.partitions"] == str((10 << 40) // (256 << 20))
    assert cluster_conf(1 << 40)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_streaming_state_partitions_are_fixed():
    conf = streaming_conf(64)
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
