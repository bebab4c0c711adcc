"""Tests comparing order-dependent operators with brute-force references, with and without hot-key slicing."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from ledgermart.operators.history import (
    drop_unchanged,
    build_month_end_snapshots,
    build_scd2,
)
from ledgermart.operators.slices import SLICE, slice_hot_keys
from ledgermart.operators.temporal import (
    asof_join_with_min_size,
    join_within_tolerance,
    point_in_time_join,
    sum_over_periods,
)
from ledgermart.operators.timeline import Timeline, sessionize, with_trailing_aggregates
from tests.support import parse_timestamp, count_rows

START_TIME = parse_timestamp("2024-01-01")
SCHEMA = "key string, time timestamp, id long, value long"


def minute(number):
    return START_TIME + timedelta(minutes=number)


def generate_random_rows(
    num_rows,
    seed=0,
    minutes=200,
    keys=("hot", "hot", "hot", "a", "b", None),
    values=(None, 1, 2, 3, 50),
):
    rng = Random(seed)
    return [
        (rng.choice(keys), minute(rng.randrange(minutes)), row_id, rng.choice(values))
        for row_id in range(num_rows)
    ]


def test_hot_key_is_sliced_evenly_when_timestamps_are_identical(spark, as_if_huge):
    skewed_key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(30_000).select(
        skewed_key.alias("key"), lit(START_TIME).alias("time"), "id"
    )
    slice_sizes_df = (
        slice_hot_keys(df, ["key"], ["time", "id"]).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_000


def test_timeline_matches_native_window_functions(spark, either_size):
    df = spark.createDataFrame(generate_random_rows(400), SCHEMA)
    value_col = col("value")
    timeline = (
        Timeline.of(df, ["key"], ["time", "id"])
        .with_previous("before", "id")
        .with_next("after", "id")
        .with_running_sums(position=lit(1), total=value_col)
        .with_running_max("peak", value_col * col("id"), include_current=False)
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.select(
        "*",
        lag(struct("id")).over(window),
        lead(struct("id")).over(window),
        row_number().over(window),
        zeroifnull(F.sum(value_col).over(window)),
        F.max(value_col * col("id")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert count_rows(timeline.rows) == count_rows(expected_df)


def test_with_next_skips_slices_emptied_by_filter(spark, as_if_huge):
    timeline = Timeline.of(
        spark.range(1000).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    filtered_timeline = timeline.where(col("id").isin(3, 500, 998)).with_next(
        "after", "id"
    )
    assert count_rows(filtered_timeline.rows, "id", "after.id") == Counter(
        [(3, 500), (500, 998), (998, None)]
    )


def test_trailing_aggregates_span_block_boundaries(spark, either_size):
    df = spark.createDataFrame(generate_random_rows(900), SCHEMA)
    window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(-2, -1)
    result_df = with_trailing_aggregates(
        df, ["key"], ["time", "id"], 2, total=F.sum("id")
    )
    assert count_rows(result_df) == count_rows(
        df.withColumn("total", F.sum("id").over(window))
    )


def test_sessionize_splits_only_when_gap_exceeds_threshold(spark, either_size):
    session_start_by_period = {
        (0, 20): 0,
        (1, 2): 0,
        (25, 25): 0,
        (31, 31): 31,
        (31, 32): 31,
        (37, 37): 31,
        (43, 50): 43,
    }
    periods = [
        ("k", minute(start), minute(end)) for start, end in session_start_by_period
    ]
    periods = spark.createDataFrame(
        periods, "key string, start timestamp, end timestamp"
    )
    sessions_df = sessionize(
        periods, ["key"], ["start", "end"], timedelta(minutes=5), "run", end="end"
    )
    assert count_rows(sessions_df, "start", "run") == Counter(
        (minute(start), minute(session_start))
        for (start, _), session_start in session_start_by_period.items()
    )


def test_scd2_keeps_reverted_values_and_distinguishes_null_from_empty(
    spark, either_size
):
    values = [
        ("ab", "c"),
        ("ab", "c"),
        ("a", "bc"),
        ("ab", "c"),
        (None, None),
        (None, None),
        ("", None),
    ]
    rows = [("k", minute(n), n, *pair) for n, pair in enumerate(values)] + [
        ("only nulls", START_TIME, 9, None, None)
    ]
    log_df = spark.createDataFrame(
        rows, "key string, time timestamp, untracked int, a string, b string"
    )
    changes_df = drop_unchanged(log_df, ["key"], "time", ["a", "b"])
    assert sorted(row.untracked for row in changes_df.collect()) == [0, 2, 3, 4, 6, 9]
    versions_df = build_scd2(log_df.where("key = 'k'"), ["key"], "time", ["a", "b"])
    validity_intervals = [(0, 2), (2, 3), (3, 4), (4, 6), (6, None)]
    expected = [
        (start, minute(start), end and minute(end), end is None)
        for start, end in validity_intervals
    ]
    assert count_rows(
        versions_df, "untracked", "valid_from", "valid_to", "is_current"
    ) == Counter(expected)


def test_month_end_snapshots_forward_fill_latest_record(spark):
    loads = [
        ("a", "2023-05-01"),
        ("a", "2024-02-29 23:59:59"),
        ("a", "2024-04-01"),
        ("b", "2024-03-01"),
    ]
    rows = [(key, parse_timestamp(time), n) for n, (key, time) in enumerate(loads)]
    log_df = spark.createDataFrame(rows, "key string, time timestamp, n int")
    snapshots_df = build_month_end_snapshots(
        log_df, ["key"], ["time"], date(2024, 1, 15), date(2024, 3, 1)
    )
    assert sorted((row.month.month, row.n) for row in snapshots_df.collect()) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (3, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_point_in_time_join_handles_long_history_with_update_burst(spark, how):
    burst_times = [minute(90) + timedelta(microseconds=n) for n in range(1, 400)]
    bounds = [
        None,
        *sorted([*map(minute, Random(1).sample(range(20, 180), 120)), *burst_times]),
        None,
    ]
    versions = [
        ("hot", start, end, version_id)
        for version_id, (start, end) in enumerate(zip(bounds, bounds[1:]))
        if version_id != 40
    ]
    versions += [
        ("a", minute(50), minute(100), -1),
        ("a", minute(100), None, -2),
        (None, None, None, -3),
    ]
    facts = [
        *generate_random_rows(500),
        ("hot", None, -1, None),
        *(("hot", time, -2, None) for time in burst_times),
    ]

    def get_version_as_of(key, time):
        candidates = (
            version for version in versions if key and time and version[0] == key
        )
        return next(
            (
                version_id
                for _, start, end, version_id in candidates
                if (start or time) <= time and (not end or time < end)
            ),
            None,
        )

    dimension_df = spark.createDataFrame(
        versions, "key string, valid_from timestamp, valid_to timestamp, version int"
    )
    joined_df = point_in_time_join(
        spark.createDataFrame(facts, SCHEMA), dimension_df, ["key"], col("time"), how
    )
    expected = [
        (fact_id, get_version_as_of(key, time)) for key, time, fact_id, _ in facts
    ]
    assert count_rows(joined_df, "id", "version") == Counter(
        pair for pair in expected if how == "left" or pair[1] is not None
    )


def test_join_within_tolerance_returns_each_pair_once(spark):
    left_rows = generate_random_rows(150, seed=1)
    right_rows = generate_random_rows(150, seed=2)
    tolerance = timedelta(minutes=3)
    right_df = spark.createDataFrame(
        right_rows, "key string, other_time timestamp, other_id long, other_value long"
    )
    joined_df = join_within_tolerance(
        spark.createDataFrame(left_rows, SCHEMA),
        right_df,
        ["key"],
        "time",
        "other_time",
        tolerance,
    )
    expected = [
        (a[2], b[2])
        for a in left_rows
        for b in right_rows
        if a[0] and a[0] == b[0] and abs(a[1] - b[1]) <= tolerance
    ]
    assert count_rows(joined_df, "id", "other_id") == Counter(expected)


def test_sum_over_overlapping_periods_uses_inclusive_bounds(spark, either_size):
    periods, events = (
        generate_random_rows(num_rows, seed=num_rows, keys=("hot", "hot", "a"))
        for num_rows in (60, 300)
    )
    duration = timedelta(minutes=7)
    start_col = col("time")
    input_dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (periods, events))
    result_df = sum_over_periods(
        *input_dfs,
        ["key"],
        start_col,
        start_col + lit(duration),
        "time",
        total=col("value"),
    )
    expected = [
        (
            period_id,
            sum(
                value or 0
                for event_key, time, _, value in events
                if event_key == key and period_start <= time <= period_start + duration
            ),
        )
        for key, period_start, period_id, _ in periods
    ]
    assert count_rows(result_df, "id", "total") == Counter(expected)


def test_asof_join_with_min_size_searches_three_levels_deep(spark, either_size):
    # Large offers are rare, so many requests must look thousands of rows back.
    offer_sizes = [1] * 2000 + [2] * 50 + [3, 4]
    offers = generate_random_rows(
        6000, seed=1, minutes=3000, keys=["hot"] * 9 + ["a"], values=offer_sizes
    )
    requests = generate_random_rows(
        150, seed=2, minutes=3100, keys=["hot", "hot", "a", "b"], values=[1, 2, 3, 4, 5]
    )
    expected = {}
    for key, time, request_id, min_size in requests:
        candidates = [
            offer[1:3]
            for offer in offers
            if offer[0] == key and offer[1] <= time and offer[3] >= min_size
        ]
        if candidates:
            expected[request_id] = max(candidates)[1]
    input_dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (requests, offers))
    assert (
        dict(
            asof_join_with_min_size(*input_dfs, ["key"], "time", "value", "id")
            .select("id", "offer.id")
            .collect()
        )
        == expected
    )
