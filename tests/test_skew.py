"""Tests that skew-aware operators split hot keys and match the built-in Spark operators."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lag,
    last,
    lit,
    rank,
)

from airshed.operators import quantiles
from airshed.operators.ordered import (
    RunningColumns,
    get_latest_records,
    with_running_columns,
    with_rank,
)
from airshed.operators.skew import HotKeys, lookup_join, salted_join
from tests.comparing import rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def skewed(make):
    """Return 600 rows, of which a third have the key "hot" and a sixth have a null key."""
    rng = random.Random(5)
    keys = ["hot"] * 200 + [None] * 100 + [f"k{rng.randrange(40)}" for _ in range(300)]
    rng.shuffle(keys)
    values = [float(rng.randrange(90)) if rng.random() < 0.8 else None for _ in keys]
    sparse_values = [n if rng.random() < 0.02 else None for n in range(len(keys))]
    input_rows = zip(range(len(keys)), keys, values, sparse_values, strict=True)
    return make.frame("n int, key string, value double, rare int", input_rows)


def test_salting_bounds_rows_per_salted_key(skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert rows(hot_keys.table, "key") == [("hot",), (None,)]
    bucket_sizes_df = hot_keys.salt(skewed).groupBy(*hot_keys.salted_keys).count()
    assert max(size for (size,) in rows(bucket_sizes_df, "count")) <= 60


@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_builtin_join(make, skewed, join, how):
    lookup_df = make.frame(
        "key string, label int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    assert rows(join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_supports_null_safe_equality(make, skewed):
    lookup_df = make.frame("key string, label int", [(None, 4)])
    assert salted_join(skewed, lookup_df, ["key"], nulls_match=True).count() == 100


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_match_window_functions(skewed, keys):
    running_columns = RunningColumns(
        {"sum": "value"}, {"last": "rare", "previous": "n"}, {"total": "value"}
    )
    window = Window.partitionBy(*keys).orderBy(desc("n"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "n",
        coalesce(F.sum("value").over(preceding_window), lit(0.0)),
        last("rare", ignorenulls=True).over(preceding_window),
        lag("n").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
    )
    result_df = with_running_columns(skewed, keys, [desc("n")], running_columns)
    assert rows(result_df, "n", "sum", "last", "previous", "total") == rows(expected_df)


@pytest.mark.parametrize(
    ("within", "nulls_first"), [([], True), ([], False), (["key"], True)]
)
def test_with_rank_matches_window_rank(skewed, within, nulls_first):
    sort_order = desc_nulls_first("value") if nulls_first else desc_nulls_last("value")
    expected_df = skewed.select(
        "n", rank().over(Window.partitionBy(*within).orderBy(sort_order))
    )
    ranked_df = with_rank(skewed, "rank", col("value"), within, nulls_first=nulls_first)
    assert ranked_df.columns == [*skewed.columns, "rank"]
    assert rows(ranked_df, "n", "rank") == rows(expected_df)


def test_percentiles_are_exact_for_hot_keys(skewed):
    non_null_df = skewed.filter("value IS NOT NULL")
    percentiles_df = (
        quantiles.compute_value_positions(non_null_df, ["key"])
        .groupBy("key")
        .agg(quantiles.percentile(98), *quantiles.middle_values())
    )
    input_rows = rows(non_null_df, "key", "value")
    for key, p98, median_low, median_high in percentiles_df.collect():
        values = sorted(value for row_key, value in input_rows if row_key == key)
        assert p98 == values[math.ceil(98 * len(values) / 100) - 1]
        assert (median_low, median_high) == (
            values[(len(values) - 1) // 2],
            values[len(values) // 2],
        )


def test_get_latest_records_removes_duplicates(make):
    input_rows = [(1, 5, "old")] + [(1, 7, "new")] * 200 + [(None, 1, "only")]
    versions_df = make.frame("key int, version int, note string", input_rows)
    assert rows(get_latest_records(versions_df, ["key"], ["version"]), "note") == [
        ("new",),
        ("only",),
    ]


def test_results_are_unchanged_after_partial_shuffle_output_loss(spark, make, skewed):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def count_outputs_by_shuffle() -> dict[int, int]:
        shuffle_ids = map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
        return {
            shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }

    lookup_df = make.frame("key string, label int", [("hot", 1), ("k1", 2)])
    joined_df = salted_join(skewed.repartition(5), lookup_df, ["key"], "left")
    result_df = with_running_columns(
        joined_df, ["key"], ["n"], RunningColumns(sum_before={"before": "label"})
    )
    existing_shuffles = count_outputs_by_shuffle()
    expected = rows(result_df)
    new_shuffles = {
        n: count
        for n, count in count_outputs_by_shuffle().items()
        if count and n not in existing_shuffles
    }
    assert new_shuffles

    # Simulate executor loss by unregistering the first map output of each new shuffle.
    for shuffle_id, count in new_shuffles.items():
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) == count - 1
    assert rows(result_df) == expected
    assert any(
        tracker.getNumAvailableOutputs(shuffle_id) == count
        for shuffle_id, count in new_shuffles.items()
    )
