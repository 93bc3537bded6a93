"""Check surrogate keys, windows, order statistics and as-of joins against plain Python, with and without slicing."""

import random
from itertools import groupby

import pytest

from starwright.operators import ordered
from starwright.operators.asof import as_of_join
from starwright.operators.frames import literal_table
from starwright.operators.quantiles import LOWER_MEDIAN, UPPER_MEDIAN, values_at_ranks
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(params=["spark", "spread_out"])
def session(request):
    return request.getfixturevalue(request.param)


def random_skewed_key(rng):
    """Sample a hot, rare or null key. The two hot keys each span several range slices and share one."""
    return rng.choices([3, 4, rng.randrange(12), None], weights=[50, 25, 20, 5])[0]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_surrogate_keys_are_consecutive_in_sort_order(session, count):
    values = random.Random(count).sample(range(-1000, 1000), count)
    df = literal_table(
        session, [(value,) for value in values], "value int"
    ).repartition(3)
    keyed_df = ordered.assign_surrogate_keys(df, ["value"], "key", start=2**40)
    assert_rows(
        keyed_df, [(value, key) for key, value in enumerate(sorted(values), 2**40)]
    )


def test_surrogate_keys_are_stable_after_shuffle_output_loss(spread_out):
    df = spread_out.range(50_000).repartition(7)
    offsets_df = (
        ordered.assign_surrogate_keys(df, ["id"], "key")
        .selectExpr("key - id AS offset")
        .distinct()
    )
    assert offsets_df.collect() == [(1,)]
    spark_env = spread_out.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert offsets_df.collect() == [(1,)]


def test_window_function_results_are_independent_of_partitioning(session, spread_out):
    rng = random.Random(1)
    rows = [
        (
            random_skewed_key(rng),
            ts,
            rng.randrange(-5, 9),
            ts if rng.random() < 0.02 else None,
        )
        for ts in range(400)
    ]
    window_functions = {
        "so_far": ordered.running_sum("amount"),
        "overall": ordered.group_sum("amount"),
        "known": ordered.last_non_null("rare"),
        "before": ordered.lag("amount"),
        "after": ordered.lead("amount"),
    }
    expected = []
    for group in group_by_key(rows):
        amounts = [row[2] for row in group]
        for i, row in enumerate(group):
            last_non_null = [
                None,
                *(value for *_, value in group[: i + 1] if value is not None),
            ][-1]
            lag_and_lead = [None, *amounts, None][i : i + 3 : 2]
            expected.append(
                (
                    *row,
                    sum(amounts[: i + 1]),
                    sum(amounts),
                    last_non_null,
                    *lag_and_lead,
                )
            )

    df = literal_table(session, rows, "key int, at int, amount int, rare int")
    result_df = ordered.with_window_functions(df, ["key"], ["at"], window_functions)
    assert ("_slice" in get_physical_plan(result_df)) == (session is spread_out)
    assert_rows(result_df, expected)


def test_running_sum_without_partition_keys_covers_all_rows(session):
    result_df = ordered.with_window_functions(
        session.range(100), [], ["id"], {"so_far": ordered.running_sum("id")}
    )
    assert_rows(result_df, [(n, n * (n + 1) // 2) for n in range(100)])


def test_order_statistics_count_ties_and_skip_nulls(session):
    rng = random.Random(2)
    rows = [(random_skewed_key(rng), rng.randrange(60)) for _ in range(300)]
    expected = [
        (g[0][0], len(g), g[(len(g) - 1) // 2][1], g[len(g) // 2][1])
        for g in group_by_key(rows)
    ]
    df = literal_table(session, [*rows, (3, None), (99, None)], "key int, value int")
    assert_rows(
        values_at_ranks(
            df, ["key"], "value", {"low": LOWER_MEDIAN, "high": UPPER_MEDIAN}
        ),
        expected,
    )


def test_as_of_join_matches_latest_state_at_or_before_event(session):
    rng = random.Random(3)
    events = [
        (random_skewed_key(rng), rng.choice([20, rng.randrange(40)]), event_id)
        for event_id in range(300)
    ]
    states = [
        (
            random_skewed_key(rng),
            rng.randrange(5, 40),
            state_id,
            rng.choice(["a", None]),
        )
        for state_id in range(40)
    ]
    states.append((4, None, 99, "from the start"))

    def get_state_as_of(key, ts):
        candidates = [
            state[1:]
            for state in states
            if key is not None and state[0] == key and (state[1] or 0) <= ts
        ]
        return max(
            candidates,
            key=lambda state: (state[0] or 0, state[1]),
            default=(None, None, None),
        )

    joined_df = as_of_join(
        literal_table(session, events, "key int, at int, event_id int"),
        literal_table(
            session, states, "key int, since int, state_id int, value string"
        ),
        "key",
        ("at", "event_id"),
        ("since", "state_id"),
    )
    assert_rows(
        joined_df,
        [
            (key, ts, event_id, *get_state_as_of(key, ts))
            for key, ts, event_id in events
        ],
    )
