"""Tests for the generic operators against hand-computed results and NumPy."""

import random
from itertools import accumulate

import numpy as np
import pytest

from duecast.errors import DataQualityError
from duecast.operators import joins, rules
from duecast.operators.histogram import compute_histograms
from duecast.operators.ordering import exact_quantiles, with_row_number, rank_descending
from duecast.operators.running_sum import with_seeded_chunks
from duecast.sources.literals import create_small_df
from tests.support import collect_by_key, records, values

OVERLAPPING_RULES = {"small": "id <= 2", "low": "if(id = 5, NULL, id BETWEEN 2 AND 4)"}


def test_audit_separates_matches_from_incremental_exclusions(spark):
    audit_df = rules.audit(spark.range(1, 11), OVERLAPPING_RULES)
    assert values(audit_df, *audit_df.columns) == [
        (1, "small", 0.2, 10, 0.2),
        (2, "low", 0.3, 8, 0.25),
    ]


def test_audit_of_empty_input_has_null_shares(spark):
    audit_df = rules.audit(spark.range(0), OVERLAPPING_RULES)
    assert values(audit_df, *audit_df.columns) == [
        (1, "small", None, 0, None),
        (2, "low", None, 0, None),
    ]


def test_null_condition_does_not_exclude_row(spark):
    assert values(rules.exclude(spark.range(1, 11), OVERLAPPING_RULES), "id") == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_excluded_rows_list_all_reasons(spark):
    actual = values(
        rules.get_excluded_rows(spark.range(1, 11), OVERLAPPING_RULES), "id", "reasons"
    )
    assert actual == [(1, ["small"]), (2, ["small", "low"]), (3, ["low"]), (4, ["low"])]


def test_require_unique_reports_failed_check(spark):
    df = spark.range(3)
    rules.require_unique("id", like=df)(df)
    with pytest.raises(DataQualityError, match="none_doubled"):
        rules.require_unique("id")(df.union(df))
    with pytest.raises(DataQualityError, match="none_lost"):
        rules.require_unique("id", like=df)(spark.range(2))


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows have key 0, a sixth have a null key, and keys >= 90 have no lookup match."""
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 99 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(90).selectExpr("int(id) AS key", "string(id * 2) AS doubled")


def test_detects_hot_keys_above_threshold(skewed):
    assert not joins.HotKeys.find(skewed, ["key"], 200)
    assert set(values(joins.HotKeys.find(skewed, ["key"], 50).only(skewed), "key")) == {
        0,
        None,
    }


def test_detects_hot_key_in_high_cardinality_data(spark):
    df = spark.range(1_000_000).selectExpr("if(id < 501, -1, id) AS key")
    assert values(joins.HotKeys.find(df, ["key"], 500).only(df).distinct(), "key") == [
        -1
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_all_join_strategies_match_plain_join(skewed, lookup, how):
    expected = values(skewed.join(lookup, "key", how), "id", "doubled")
    assert (
        values(joins.join_lookup(skewed, lookup, ["key"], how), "id", "doubled")
        == expected
    )
    assert (
        values(
            joins.join_lookup(skewed, lookup, ["key"], how, max_bytes=0),
            "id",
            "doubled",
        )
        == expected
    )
    assert (
        values(
            joins.HotKeys.find(skewed, ["key"], 50).join(skewed, lookup, how),
            "id",
            "doubled",
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_salted_above_broadcast_limit(
    skewed, lookup, many_tasks, no_automatic_broadcast, how
):
    hot_keys = joins.HotKeys.find(skewed, ["key"], 50, max_bytes=0)
    joined_df = hot_keys.join(skewed, lookup, how)
    expected_df = skewed.join(lookup, "key", how)
    assert values(joined_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert (
        len(
            set(
                values(
                    hot_keys.only(skewed).selectExpr(
                        "if(key = 0, spark_partition_id(), -1) AS task"
                    ),
                    "task",
                )
            )
        )
        > 2
    )


def test_threshold_applies_regardless_of_hot_key_count(spark):
    df = spark.range(250_000).selectExpr("if(id < 150000, id % 15000, id) AS key")
    hot_keys = joins.HotKeys.find(df, ["key"], 9)
    assert (hot_keys.count, hot_keys.heaviest, hot_keys.only(df).count()) == (
        15_000,
        10,
        150_000,
    )


@pytest.mark.parametrize("max_bytes", [0, 320, joins.MAX_BROADCAST_BYTES])
def test_prefilter_keeps_only_matching_keys_at_any_broadcast_limit(
    skewed, lookup, max_bytes
):
    keys_df = lookup.selectExpr("key DIV 4 * 4 AS key")
    expected = values(skewed.filter("key % 4 = 0 AND key < 90"), "id")
    assert values(joins.prefilter_by_keys(skewed, keys_df, max_bytes), "id") == expected


def test_broadcast_check_accounts_for_string_size(spark):
    assert joins.fits_broadcast(
        spark.range(10).selectExpr("'x' AS text"), max_bytes=1000
    )
    assert not joins.fits_broadcast(
        spark.range(10).selectExpr("repeat('x', 200) AS text"), max_bytes=1000
    )


@pytest.fixture
def samples(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(701)],
        "lumpy": [1.0] * 300 + [float(rng.randrange(9)) for _ in range(100)],
        "pair": [-1.0, 3.0],
        "single": [5.0],
    }
    rows = [
        {"name": name, "value": value}
        for name, group in groups.items()
        for value in group
    ]
    return groups, create_small_df(spark, rows, "name string, value double")


def test_row_numbers_are_consecutive_across_partitions(samples, many_tasks):
    groups, df = samples
    actual = values(
        with_row_number(df, ["name"], ["value"], "number"), "name", "number", "value"
    )
    assert actual == [
        (name, *pair)
        for name in sorted(groups)
        for pair in enumerate(sorted(groups[name]), start=1)
    ]


@pytest.mark.parametrize("max_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_ties_share_a_rank(samples, many_tasks, max_bytes):
    groups, df = samples
    ranked = records(rank_descending(df, ["name"], "value", "rank", max_bytes))
    assert len(ranked) == sum(map(len, groups.values()))
    assert all(
        row["rank"] == 1 + sum(other > row["value"] for other in groups[row["name"]])
        for row in ranked
    )


def test_quantiles_match_numpy(samples, many_tasks):
    groups, df = samples
    probabilities = {
        "least": 0.0,
        "tail": 0.0001,
        "third": 1 / 3,
        "middle": 0.5,
        "top": 0.9999,
        "most": 1.0,
    }
    actual = collect_by_key(
        exact_quantiles(df, ["name"], "value", probabilities), "name"
    )
    for name, group in groups.items():
        assert [actual[name][q] for q in probabilities] == pytest.approx(
            np.quantile(group, list(probabilities.values())), rel=1e-12
        )


@pytest.mark.parametrize("run_length", [1, 7, 50])
def test_seeded_chunks_exactly_match_sequential_running_sum(
    spark, many_tasks, run_length
):
    rng = random.Random(2)
    series = {
        "copies": [0.1] * 3000,
        "uniform": [rng.random() for _ in range(3000)],
        "all ties": [1.25, *(rng.randrange(8) * 2.0**-53 for _ in range(3000))],
        "edge of a grid": [
            2 - 2.0**-43,
            *(rng.randrange(8) * 2.0**-53 for _ in range(3000)),
        ],
        "growing": [10 ** (step / 10 - rng.uniform(300, 323)) for step in range(3000)],
        "zeros": [0.0] * 120,
    }
    numbered_rows = [
        {"name": name, "number": number, "value": value}
        for name, addends in series.items()
        for number, value in enumerate(addends, start=1)
    ]
    df = create_small_df(
        spark, numbered_rows, "name string, number bigint, value double"
    )
    running_sum_df = with_seeded_chunks(
        df, "name", "number", "value", run_length
    ).selectExpr(
        "name",
        "number",
        "sum(addend) OVER (PARTITION BY name, run ORDER BY number) AS total",
    )
    expected = [
        (name, *pair)
        for name in sorted(series)
        for pair in enumerate(accumulate(series[name]), start=1)
    ]
    assert values(running_sum_df, "name", "number", "total") == expected


def test_histogram_matches_numpy(samples):
    groups, df = samples
    counts, edges = np.histogram(groups["spread"], 50)
    actual = values(
        compute_histograms(df.filter("name = 'spread'"), ["value"], 50),
        "bin",
        "row_count",
        "bin_end",
        "density",
    )
    assert [row[1] for row in actual] == counts.tolist()
    assert [row[2] for row in actual] == pytest.approx(edges[1:])
    assert [row[3] for row in actual] == pytest.approx(
        np.histogram(groups["spread"], 50, density=True)[0]
    )


def test_histogram_of_constant_and_empty_columns(spark):
    df = spark.range(3).selectExpr("7 AS constant", "double('NaN') AS missing")
    histogram_df = compute_histograms(df, df.columns, 14)
    assert values(histogram_df, *histogram_df.columns) == [
        ("constant", 0, 7.0, 7.0, 3, None)
    ]
