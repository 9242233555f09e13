"""Session helpers: input size from file metadata and the settings derived from it."""

from __future__ import annotations

from settlewatch.schemas import SOURCE_NAMES
from settlewatch.session import input_bytes, recommended_settings


def test_input_bytes_counts_every_table(spark, data_root):
    small = input_bytes(spark, f"{data_root}/sf0.001", SOURCE_NAMES)
    larger = input_bytes(spark, f"{data_root}/sf0.01", SOURCE_NAMES)
    assert 0 < small < larger


def test_missing_tables_count_nothing(spark, tmp_path):
    assert input_bytes(spark, str(tmp_path), SOURCE_NAMES) == 0


def test_partitions_follow_input_size():
    tb = 1024**4
    big = recommended_settings(100 * tb, executor_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 30 * 1024
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_small_input_keeps_two_waves():
    assert recommended_settings(1000, executor_cores=8)["spark.sql.shuffle.partitions"] == "16"
