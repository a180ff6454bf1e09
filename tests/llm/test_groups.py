"""Tests for the join, ranking and batching helpers shared by the operators."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import SMALL_BATCH_CONF
from tests.support import assert_same_table, collect_sorted_rows, spark_settings
from tieout.llm.batches import batch_by_bytes, rebatch_by_key
from tieout.llm.groups import join_groups, with_global_rank


def test_skewed_join_key_is_spread_across_partitions_without_aqe(spark):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 > 0, null, id) as key"
    )
    groups_df = skewed_df.groupBy("key").agg(F.count("*").alias("members"))
    with spark_settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = join_groups(skewed_df, groups_df, "key", "id")
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 5000
        )
        assert_same_table(
            joined_df,
            skewed_df.selectExpr("*", "if(key is null, 20000L, 1L) as members"),
        )


def test_global_rank_is_contiguous_across_partitions(spark):
    with spark_settings(spark, SMALL_BATCH_CONF):
        assert collect_sorted_rows(
            with_global_rank(spark.range(100), F.desc("id"))
        ) == [(i, 99 - i) for i in range(100)]


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_preserves_rows_and_never_splits_groups(keys, batch_size):
    batches = (
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


def test_batches_are_balanced_by_bytes():
    batches = batch_by_bytes(
        pa.array(["éé", None, "a", "bb", "a very long one", "c"]), limit=5
    )
    assert [batch.to_pylist() for batch in batches] == [
        ["éé", "", "a"],
        ["bb"],
        ["a very long one"],
        ["c"],
    ]
