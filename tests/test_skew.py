"""Tests that the skew-handling operators return exact results and distribute hot keys across partitions."""

import random
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeloom.operators.skew import (
    attach,
    exact_quantiles,
    number_rows,
    running_total,
    top_per_group,
    with_neighbours,
)
from citeloom.operators.skew.blocks import BLOCK_ROWS_SETTING
from tests.support import assert_rows, get_final_plan, make_df, settings


@pytest.fixture(params=[1, 7, 10_000], ids="blocks of {}".format)
def block_rows(spark, request):
    with settings(spark, {BLOCK_ROWS_SETTING: str(request.param)}):
        yield


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    rows_by_key = defaultdict(list)
    for sort_key in sorted(rng.sample(range(-(2**60), 2**60), 300)):
        key = (
            "hot"
            if rng.random() < 0.5
            else rng.choice(["", "é", "😀", *map(str, range(30))])
        )
        rows_by_key[key].append(
            (key, sort_key, rng.randint(0, 5), rng.choice([None, 0.5, rng.random()]))
        )
    return {**rows_by_key, "unknown": [("unknown", 0, 1, None)]}


@pytest.fixture
def rows(spark, groups):
    shuffled = sorted(
        (row for group in groups.values() for row in group), key=lambda row: str(row[1])
    )
    return make_df(
        spark, "key STRING, place BIGINT, amount BIGINT, value DOUBLE", shuffled
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    return spark.range(600_000, numPartitions=16).withColumn(
        "key", F.expr("if(rand(1) < 1 / 3, 0, id div 10)")
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("block_rows")
def test_running_totals(rows, groups):
    expected = []
    for group in groups.values():
        expected += [
            (*row, total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    assert_rows(
        running_total(rows, ["key"], ["place"], F.col("amount"), "total"), expected
    )


@pytest.mark.usefixtures("block_rows")
def test_global_row_numbers_use_code_point_order_with_nulls_first(rows, groups):
    sorted_rows = sorted(
        chain(*groups.values()), key=lambda row: (row[3] or 0, row[0], row[1])
    )
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows(number_rows(rows, [], ["value", "key", "place"], "number"), expected)


@pytest.mark.usefixtures("block_rows")
def test_with_neighbours_adds_lag_and_lead_values(rows, groups):
    expected = []
    for group in groups.values():
        padded = [None, *({"value": row[3]} for row in group), None]
        expected += [
            (*row, index + 1, len(group), padded[index], padded[index + 2])
            for index, row in enumerate(group)
        ]
    assert_rows(with_neighbours(rows, ["key"], ["place"], ["value"]), expected)


@pytest.mark.usefixtures("block_rows")
@pytest.mark.parametrize("frequency", [None, "amount"])
def test_exact_quantiles_match_numpy(rows, groups, frequency):
    probabilities = [0, 0.05, 0.5, 0.95, 1]
    expected = []
    for key, group in groups.items():
        repeated = (
            [value] * (amount if frequency else 1)
            for _, _, amount, value in group
            if value is not None
        )
        values = list(chain(*repeated))
        expected.append(
            (
                key,
                *(
                    np.quantile(values, probabilities).tolist()
                    if values
                    else [None] * 5
                ),
            )
        )
    quantiles_df = exact_quantiles(rows, ["key"], ["value"], probabilities, frequency)
    assert_rows(
        quantiles_df.select("key", *(F.col("value")[index] for index in range(5))),
        expected,
    )


def test_number_rows_splits_hot_key_across_partitions(spark, hot_rows):
    with settings(
        spark,
        {
            BLOCK_ROWS_SETTING: "5000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert (
            largest_partition_share(
                number_rows(hot_rows, ["key"], ["id"], "number").filter("number > 0")
            )
            < 0.25
        )


def test_attach_splits_hot_key_when_joining_to_own_aggregate(spark, hot_rows):
    wide_df = hot_rows.withColumn("text", F.sha2(F.col("id").cast("string"), 512))
    counts_df = hot_rows.groupBy("key").agg(F.count("*").alias("size"))
    post_join_filter = F.hash("text", "size") != 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            largest_partition_share(
                wide_df.join(counts_df, "key", "left").filter(post_join_filter)
            )
            > 0.33
        )
        assert (
            largest_partition_share(
                attach(wide_df, counts_df, ["key"]).filter(post_join_filter)
            )
            < 0.15
        )


def test_top_per_group_applies_partial_limit_before_shuffle(hot_rows):
    plan = get_final_plan(
        top_per_group(hot_rows, ["key"], ["id"], 3, "place").filter("id < 0")
    )
    assert plan.index("Final\n") < plan.index("Exchange") < plan.index("Partial")


def test_top_per_group_splits_hot_key_for_large_limit(spark):
    top_df = top_per_group(
        spark.range(60_000).withColumn("run", F.col("id") % 2),
        ["run"],
        [F.desc("id")],
        5000,
        "place",
    )
    assert_rows(
        top_df.select("id", "place"),
        [(row_id, (60_001 - row_id) // 2) for row_id in range(50_000, 60_000)],
    )
    assert get_final_plan(top_df).count("Exchange") == 2
