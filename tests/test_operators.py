"""Compare generic operators with brute-force results, with and without splitting groups."""

import bisect
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill import settings
from candlemill.operators.dense import decayed_sums, sum_over_rows
from candlemill.operators.fan_out import FanOutJoiner
from candlemill.operators.graphs import resolve_chain_ends, component_roots, local_roots
from candlemill.operators.groups import GROUP_SIZE
from candlemill.operators.ranking import (
    POSITION,
    RANK,
    median_by_position,
    with_position,
    with_rank,
)
from candlemill.operators.rows import last_per_key
from candlemill.operators.series import apply_over_series
from tests.support import assert_same_rows


@pytest.fixture(params=["whole", "split"])
def either_plan(request, configure):
    if request.param == "split":
        for limit in (
            settings.RANKING_ROWS,
            settings.SERIES_ROWS,
            settings.JOIN_FAN_OUT,
        ):
            configure(limit, 4)
        configure("spark.sql.shuffle.partitions", 13)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def groups():
    """Return sorted values by key, skewed toward one hot key with one dominant value."""
    rng = random.Random(3)
    return {
        "hot": sorted([5] * 200 + [rng.randrange(12) for _ in range(100)]),
        "spread": sorted(rng.sample(range(1_000), 31)),
        "pair": [2, 2],
        "single": [9],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    pairs = [(key, value) for key, values in groups.items() for value in values]
    random.Random(4).shuffle(pairs)
    indexed_rows = [(*pair, index) for index, pair in enumerate(pairs)]
    return spark.createDataFrame(indexed_rows, "key string, value int, number int")


def test_ties_share_a_rank_and_leave_a_gap(either_plan, rows, groups):
    ranked_df = with_rank(rows, ["key"], ["value"]).select(
        "key", "value", RANK, GROUP_SIZE
    )
    expected = [
        (key, value, bisect.bisect_left(values, value) + 1, len(values))
        for key, values in groups.items()
        for value in values
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_global_ranking_puts_nulls_first(either_plan, spark):
    values = [None] * 30 + [1, 1, 2]
    df = spark.createDataFrame(list(enumerate(values)), "number int, value int")
    ranks = {(row.value, row[RANK]) for row in with_rank(df, [], ["value"]).collect()}
    assert ranks == {(None, 1), (1, 31), (2, 33)}


def test_row_numbers_and_median_per_group(either_plan, rows, groups):
    numbered_df = with_position(rows, ["key"], ["value"])
    expected = [
        (key, *entry)
        for key, values in groups.items()
        for entry in enumerate(values, 1)
    ]
    assert_same_rows(numbered_df.select("key", POSITION, "value").collect(), expected)
    medians_df = numbered_df.groupBy("key").agg(median_by_position(F.col("value")))
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_windows_span_block_boundaries_and_duplicate_rows(either_plan, rows, groups):
    def add_rolling_sum(df, window):
        return df.withColumn("total", F.sum("value").over(window.rowsBetween(-9, 2)))

    def scan_series(df, scanner):
        return scanner.scan(df, ["value"], add_rolling_sum, before=9, after=2)

    sums_df = apply_over_series(rows.drop("number"), ["key"], scan_series).select(
        "key", POSITION, "total"
    )
    expected = [
        (key, index + 1, sum(values[max(0, index - 9) : index + 3]))
        for key, values in groups.items()
        for index in range(len(values))
    ]
    assert_same_rows(sums_df.collect(), expected)


def test_fan_out_join_matches_inner_join(either_plan, spark, rows):
    notes = [("hot", "a"), ("hot", "b"), ("pair", "c"), ("unwatched", "d"), (None, "e")]
    notes = spark.createDataFrame(notes, "key string, note string")
    assert_same_rows(
        FanOutJoiner(rows, "key").join(notes).collect(),
        rows.join(notes, "key").collect(),
    )


def test_last_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 7), ("a", 2, None)], "key string, at int, value int"
    )
    latest_df = last_per_key(df, ["key"], ["at"], copies=F.count("*"))
    assert_same_rows(latest_df.collect(), [("a", 2, None, 2)])


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (200, 200),
    ]
    edges += [(rng.randrange(100, 150), rng.randrange(100, 150)) for _ in range(35)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    roots_df = component_roots(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(roots_df.collect(), expected)
    local_result = enumerate(local_roots(201, *np.array(edges).T))
    assert_same_rows(
        [(node, root) for node, root in local_result if node != root], expected
    )


def test_chains_resolve_to_terminal_nodes(spark):
    edges = [*((n, n + 1) for n in range(20)), (20, None), (30, 18), (40, None)]
    resolved_df = resolve_chain_ends(
        spark.createDataFrame(edges, "step int, next_step int")
    )
    expected = [*((n, 20, 21 - n) for n in range(21)), (30, 20, 4), (40, 40, 1)]
    assert_same_rows(resolved_df.collect(), expected)


def test_sum_over_rows_includes_every_chunk(spark, configure):
    configure(settings.MATRIX_TICKERS, 7)
    df = spark.range(0, 400, 1, 8).filter(F.col("id") < 100)
    total = sum_over_rows(
        df, lambda chunk: np.array([len(chunk), chunk["id"].sum().as_py()])
    )
    assert total.tolist() == [100, 4950]


@pytest.mark.parametrize("decay", [0.0, 0.5, 0.999])
def test_decayed_sums_match_recurrence(decay):
    values = np.random.default_rng(6).normal(size=100)
    expected = [
        sum(values[k] * decay ** (t - k) for k in range(t + 1)) for t in range(100)
    ]
    np.testing.assert_allclose(decayed_sums(values, decay), expected)
