"""Tests comparing the generic operators with standard window functions, joins and brute-force references."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from staygrid.operators import checks
from staygrid.operators.components import find_connected_components
from staygrid.operators.joins import salted_left_join
from staygrid.operators.ordering import (
    with_global_rank,
    with_adjacent_rows,
    with_position,
)
from staygrid.operators.periods import changelog_to_periods, join_point_in_time
from staygrid.operators.relabel import match_rule_table
from staygrid.operators.series import (
    change_between_dates,
    find_consecutive_runs,
    find_date_gaps,
)
from staygrid.operators.similarity import candidate_pairs, similar_sets
from staygrid.runtime import local_table
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import at, day, raw
from tests.settings import session_settings


@pytest.fixture
def events(spark):
    """Return events with unique timestamps per key, unevenly distributed across hours and with one hot key."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key",
        "TIMESTAMP_NTZ '2022-03-12 20:00:00' + make_dt_interval(0, 0, 0, id * id / 10) AS time",
        "if(id % 7 = 0, NULL, id) AS value",
    )


def test_adjacent_rows_match_lag_and_lead(events):
    over_clause = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = events.selectExpr(
        "*",
        f"lag(struct(value)) {over_clause} AS previous",
        f"lead(struct(value)) {over_clause} AS following",
    )
    assert_same_rows(
        with_adjacent_rows(events, ["key"], "time", ["value"]), expected_df
    )


def test_positions_match_window_functions(events):
    expected_df = events.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY time)) AS position",
        "count(*) OVER (PARTITION BY key) AS last_position",
    )
    assert_same_rows(
        with_position(events, ["key"], "time").select(*expected_df.columns), expected_df
    )


def test_global_rank_matches_window_functions(spark):
    df = spark.range(4000).selectExpr(
        "id", "bigint(hash(id) div pow(10, id % 10)::bigint) AS amount"
    )
    expected_df = df.selectExpr(
        "*",
        "bigint(rank() OVER (ORDER BY amount DESC)) AS rank",
        "sum(amount) OVER (ORDER BY amount DESC) AS running_total",
        "sum(amount) OVER () AS grand_total",
    )
    assert_same_rows(
        with_global_rank(df, "amount").select(*expected_df.columns), expected_df
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_periods_match_window_functions_with_duplicates_and_ties(spark, partitions):
    changes_df = spark.range(2000, numPartitions=partitions).selectExpr(
        "id % 3 AS key",
        "if(id % 11 = 0, NULL, TIMESTAMP_NTZ '2022-03-12' + make_dt_interval(0, 0, id % 13 * id % 13 * 25)) AS time",
        "if(id % 17 = 0, NULL, id % 5) AS state",
    )
    next_time = "lead(time) OVER (PARTITION BY key ORDER BY time NULLS LAST, state)"
    expected_df = changes_df.selectExpr(
        "*",
        "time AS valid_from",
        f"coalesce({next_time} - INTERVAL 1 DAY, TIMESTAMP_NTZ '2022-07-31') AS valid_to",
    )
    assert_same_rows(
        changelog_to_periods(changes_df, ["key"], "time", day("2022-07-31"), ["state"]),
        expected_df,
    )


def test_open_periods_end_today_by_default(spark):
    changes_df = local_table(
        spark, [(1, at("2020-01-01"))], "key int, time timestamp_ntz"
    )
    valid_to = changelog_to_periods(changes_df, ["key"], "time").first().valid_to
    assert (
        valid_to.time() == dt.time()
        and abs(valid_to.date() - dt.date.today()).days <= 1
    )


def test_point_in_time_join_has_no_match_on_day_of_intraday_change(spark):
    changes = [(1, at("2022-01-02"), "old"), (1, at("2022-01-04 10:00"), "new")]
    changelog_df = local_table(
        spark, changes, "key int, time timestamp_ntz, state string"
    )
    periods_df = changelog_to_periods(changelog_df, ["key"], "time", day("2022-01-06"))
    daily_df = local_table(
        spark, [(1, dt.date(2022, 1, n)) for n in range(1, 8)], "key int, date date"
    )
    states = [
        state
        for _, state in sorted_rows(
            join_point_in_time(daily_df, periods_df, "key", "date"), "date", "state"
        )
    ]
    assert states == [None, "old", "old", None, "new", "new", None]


def test_salted_join_matches_left_join_and_distributes_rows(spark):
    left_df = spark.range(60).selectExpr("nullif(id % 6, 5) AS key", "id AS day")
    right_df = spark.range(900, numPartitions=3).selectExpr(
        "if(id % 9 = 0, nullif(id % 4, 3), 1) AS key", "id % 2 AS copy"
    )
    joined_df = salted_left_join(left_df, right_df, "key", copies_per_task=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_finds_consecutive_runs_and_date_gaps(spark):
    daily_df = local_table(
        spark,
        [(1, dt.date(2022, 1, n)) for n in (1, 2, 3, 6, 8, 9)],
        "key int, date date",
    )
    runs = sorted_rows(find_consecutive_runs(daily_df, ["key"], "date"))
    gaps = sorted_rows(find_date_gaps(daily_df, ["key"], "date"))
    assert [(first.day, last.day, length) for _, first, last, length in runs] == [
        (1, 3, 3),
        (6, 6, 1),
        (8, 9, 2),
    ]
    assert [(first.day, last.day, length) for _, first, last, length in gaps] == [
        (4, 5, 2),
        (7, 7, 1),
    ]


def test_change_between_dates_requires_both_dates_and_is_antisymmetric(spark):
    first, last = day("2021-07-12"), day("2022-07-11")
    rows = [
        (1, first, 100),
        (1, last, 130),
        (2, first, 50),
        (3, first, None),
        (3, last, 5),
    ]
    daily_df = local_table(spark, rows, "key int, date date, price bigint")
    assert sorted_rows(
        change_between_dates(daily_df, ["key"], "date", "price", first, last)
    ) == [(1, 30), (3, None)]
    assert sorted_rows(
        change_between_dates(daily_df, ["key"], "date", "price", last, first)
    ) == [(1, -30), (3, None)]


@pytest.mark.parametrize("rules_per_pass", [1, 2, 100])
def test_lowest_numbered_matching_rule_applies_regardless_of_batch_size(
    spark, rules_per_pass
):
    rules = [
        (30, [], [], ["other"]),
        (10, ["a", None], ["%", "."], ["x", "x", None]),
        (20, ["a"], [None], []),
    ]
    labels_df = local_table(spark, [("a.",), ("ab",), ("b%",)], "label string")
    matched_df = match_rule_table(
        labels_df, "label", raw(spark, "amenity_rules", rules), rules_per_pass
    )
    assert sorted_rows(matched_df) == [
        ("a.", 10, ["x"]),
        ("ab", 20, []),
        ("b%", 30, ["other"]),
    ]


def test_checks_report_duplicates_unaccepted_values_and_nulls(spark):
    df = local_table(
        spark,
        [(1, "t"), (1, None), (2, "x"), (None, "x"), (None, None)],
        "id int, flag string",
    )
    assert sorted_rows(checks.find_duplicate_keys(df, ["id"])) == [(1, 2)]
    assert sorted_rows(checks.find_unaccepted_values(df, "flag", ["t", "f"])) == [
        ("x", 2)
    ]
    null_counts = sorted_rows(checks.count_nulls(df, ["id", "flag"], "id"))
    assert null_counts == [("flag", None, 1), ("flag", 1, 1), ("id", None, 2)]


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    memberships = [
        (item, f"link {index}")
        for index, pair in enumerate(itertools.pairwise(chain))
        for item in pair
    ]
    memberships += [(item, f"step {item // 2}") for item in range(64)]
    memberships += [(item, f"rung {(item + 1) // 2}") for item in range(64)]
    memberships += [(item, "crowd") for item in range(5000, 7000)] + [
        (9000, "alone")
    ] * 2
    expected = [
        *((item, 0) for item in range(1, 64)),
        *((item, 1000) for item in range(1001, 1300)),
        *((item, 5000) for item in range(5001, 7000)),
    ]
    assert (
        sorted_rows(
            find_connected_components(
                local_table(spark, memberships, "item int, key string")
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(2)
    sets = []
    for size in (1, 2, 3, 5, 10, 20, 54, 60, 68, 75, 120):
        base_set = set(rng.sample(range(150), size))
        for _ in range(14):
            edits = set(rng.sample(range(150), rng.randint(0, 1 + size // 4)))
            sets.append((len(sets), rng.choice("ab"), base_set ^ edits or base_set))
    expected = [
        (
            id_a,
            id_b,
            block_a,
            len(set_a & set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (id_a, block_a, set_a), (id_b, block_b, set_b) in itertools.combinations(
            sets, 2
        )
        if block_a == block_b and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    sets_df = local_table(
        spark, sets, "set_id bigint, block string, elements array<int>"
    )
    assert (
        expected
        and sorted_rows(similar_sets(sets_df, ["block"], threshold)) == expected
    )


def test_candidate_pairs_prunes_most_pairs_of_large_dissimilar_sets(spark):
    rng = random.Random(3)
    sets = [(set_id, "a", rng.sample(range(125), 60)) for set_id in range(600)]
    sets_df = local_table(
        spark, sets, "set_id bigint, block string, elements array<int>"
    )
    assert candidate_pairs(sets_df, ["block"], 0.8).count() < 0.05 * 600 * 599 / 2
