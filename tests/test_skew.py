"""Tests that skewed keys are distributed across tasks without changing results, and that query plans scale."""

import random
import re
import statistics
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
    spark_settings,
    write_feeds,
)
from tieout.operators import components, positions
from tieout.operators.joins import (
    find_hot_keys,
    lookup,
    lookup_all,
    salted_lookup,
    pair_up,
)
from tieout.operators.median import exact_median
from tieout.plans import daily, history, nested_reports, triage, valuation
from tieout.sources.feeds import FeedReader
from tieout.sources.schemas import BOOK_POSITIONS, CUSTODIAN_LOTS, CUSTODIAN_SECURITIES
from tieout.storage.reports import ReportSpec

# Make small inputs behave like large tables by disabling broadcast joins and shrinking partition sizes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1024,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def get_max_partition_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_lets_aqe_split_hot_key_against_aggregated_dimension(spark):
    fact_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 > 0, 0, id) as key", "sha1(string(id)) as payload"
    )
    dim_df = spark.range(60_000).groupBy(F.expr("id div 2").alias("key")).count()
    with spark_settings(spark, LARGE_TABLE_CONF):
        assert get_max_partition_share(fact_df.join(dim_df, "key", "left")) > 0.6
        assert get_max_partition_share(lookup(fact_df, dim_df, ["key"])) < 0.1


def test_salted_lookup_distributes_null_keys_without_aqe(spark):
    fact_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "id", "if(id % 3 > 0, null, string(id)) as key"
    )
    dim_df = spark.range(-1, 30_000).selectExpr(
        "nullif(string(id), '-1') as key", "id as found"
    )
    with spark_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        assert (
            get_max_partition_share(salted_lookup(fact_df, dim_df, ["key"], "id"))
            < 0.15
        )
        assert_same_table(
            salted_lookup(fact_df, dim_df, ["key"], "id"),
            lookup(fact_df, dim_df, ["key"]),
        )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_distributes_cash_key_without_aqe_and_matches_unsalted_result(
    spark, nulls_match
):
    key_expr = (
        "case when id % 3 > 0 then 'cash' when id % 300 > 0 then string(id) end as key"
    )
    fact_df = spark.range(0, 30_000, 1, 16).selectExpr("id", key_expr)
    dim_df = (
        spark.range(30_000)
        .where("id < 3 or id % 3 = 0 and id % 300 > 0")
        .selectExpr(key_expr, "id as found")
    )
    with spark_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        unsalted_df = lookup(fact_df, dim_df, ["key"], nulls_match=nulls_match)
        salted_df = salted_lookup(fact_df, dim_df, ["key"], "id", ["cash"], nulls_match)
        assert (
            get_max_partition_share(salted_df)
            < 0.2
            < 0.6
            < get_max_partition_share(unsalted_df)
        )
        assert_same_table(salted_df, unsalted_df)


def test_lookup_all_splits_hot_key_on_right_side(spark):
    fact_df = spark.range(-10, 30_000).toDF("key")
    skewed_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 > 0, 0, id) as key", "sha1(string(id)) as payload"
    )
    with spark_settings(spark, LARGE_TABLE_CONF):
        assert get_max_partition_share(lookup_all(fact_df, skewed_df, ["key"])) < 0.1
        assert_same_table(
            lookup_all(fact_df, skewed_df, ["key"]),
            fact_df.join(skewed_df, "key", "left"),
        )


def test_salted_full_join_matches_unsalted_join(spark):
    def create_keyed_df(value_col, rows_per_key):
        keys = [
            key for key, row_count in rows_per_key.items() for _ in range(row_count)
        ]
        return spark.createDataFrame(
            pa.table({"key": keys, value_col: [i % 7 for i in range(len(keys))]})
        )

    left_df = create_keyed_df(
        "a",
        {
            "left": 50,
            "right": 2,
            "both": 30,
            "left alone": 40,
            None: 35,
            "cold": 1,
            "cold left": 1,
        },
    )
    right_df = create_keyed_df(
        "b",
        {
            "left": 2,
            "right": 50,
            "both": 30,
            "right alone": 40,
            None: 1,
            "cold": 2,
            "cold right": 1,
        },
    )
    hot_keys_df = find_hot_keys(left_df, right_df, ["key"], rows_per_piece=3)
    assert {key for (key,) in collect_sorted_rows(hot_keys_df, "key")} == {
        "left",
        "right",
        "both",
        "left alone",
        "right alone",
        None,
    }
    assert_same_table(
        pair_up(left_df, right_df, ["key"], hot_keys_df),
        pair_up(left_df, right_df, ["key"]),
    )


def test_salting_distributes_identical_rows(spark):
    left_df = spark.range(0, 20_000, 1, 32).selectExpr("'hot' as key", "1 as a")
    right_df = spark.range(1).selectExpr("'hot' as key", "2 as b")
    with spark_settings(spark, LARGE_TABLE_CONF):
        assert (
            get_max_partition_share(
                pair_up(
                    left_df,
                    right_df,
                    ["key"],
                    find_hot_keys(left_df, right_df, ["key"], rows_per_piece=500),
                )
            )
            < 0.4
        )


def test_reconciliation_salts_only_keys_still_hot_after_aggregation(
    spark, tmp_path, monkeypatch
):
    day = date(2025, 3, 24)
    data_dir = write_feeds(
        tmp_path,
        book_positions=[
            (day, day, "A", "S", 1, units, 1, 1, "f") for units in range(1, 31)
        ],
        custodian_lots=[(day, day, "A", security, 1, 1, 1) for security in "ST" * 40],
    )
    unsalted_df = daily.reconcile_positions(spark, data_dir)
    salt_bucket_counts = []

    def pair_up_spy(left, right, keys, hot):
        salt_bucket_counts.extend(
            collect_sorted_rows(hot, "security_id", "_left_pieces", "_right_pieces")
        )
        return pair_up(left, right, keys, hot)

    monkeypatch.setattr(positions, "pair_up", pair_up_spy)
    input_dfs = FeedReader(spark, data_dir).read_all(
        BOOK_POSITIONS, CUSTODIAN_LOTS, CUSTODIAN_SECURITIES
    )
    assert_same_table(
        positions.reconcile(*input_dfs, rows_per_piece=10).drop("snapshot_date"),
        unsalted_df,
    )
    assert salt_bucket_counts == [("S", 3, 1)]


def test_report_with_constant_sort_key_spans_multiple_partitions(spark):
    df = spark.range(0, 20_000, 1, 16).selectExpr("id div 100000 as account", "id")
    with spark_settings(spark, LARGE_TABLE_CONF):
        assert get_max_partition_share(ReportSpec("hot", ["account"]).lay_out(df)) < 0.3


@pytest.mark.parametrize("accuracy", [5, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    groups = {
        size: [
            rng.choice([0.0, 1.0, rng.gauss(0, 1), rng.gauss(0, 9)])
            for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 50)
    }
    groups |= {size: [rng.gauss(0, 1) for _ in range(size)] for size in (999, 5000)}
    rows = [
        {"size": size, "value": value}
        for size, values in groups.items()
        for value in [*values, None]
    ]
    medians_df = exact_median(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["size"], "value", accuracy
    )
    assert collect_sorted_rows(medians_df) == [
        (size, statistics.median(values)) for size, values in groups.items()
    ]


def test_connected_components_handles_chain_and_star_graphs_across_partitions(spark):
    edges = [(f"chain {i:04d}", f"chain {i + 1:04d}") for i in range(400)]
    edges += [("star hub", f"star {spoke}") for spoke in range(400)] + [
        ("alone 1", "alone 1"),
        ("pair 1", "pair 2"),
    ]
    with spark_settings(spark, LARGE_TABLE_CONF):
        actual = collect_sorted_rows(
            components.connected_components(
                spark.createDataFrame(edges, "node string, neighbour string")
            )
        )
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    groups = {(node.split()[0], component) for node, component in actual}
    assert len(groups) == len({component for _, component in groups}) == 4


@pytest.mark.parametrize(
    "job",
    [
        history.break_episodes,
        history.break_trend,
        triage.household_break_exposure,
        valuation.household_monthly_flows,
        nested_reports.report_subtotal_check,
    ],
)
def test_plan_has_no_python_udf_nested_loop_join_or_single_partition_stage(spark, job):
    plan = get_physical_plan(job(spark, get_sample_dir("sf0.001")))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_top_breaks_plan_pushes_down_date_filter_and_limits_rows_per_partition(spark):
    plan = get_physical_plan(
        triage.top_breaks_per_custodian(spark, get_sample_dir("sf0.001"))
    )
    assert all(
        "EqualTo(snapshot_date" in line
        for line in plan.splitlines()
        if line.startswith("PushedFilters")
    )
    assert re.search(r"row_number\(\), 20, Partial", plan)


def test_reports_are_flattened_without_a_shuffle(spark):
    plan = get_physical_plan(
        nested_reports.report_cells(spark, get_sample_dir("sf0.001"))
    )
    assert "Exchange" not in plan and "request_json" not in plan
