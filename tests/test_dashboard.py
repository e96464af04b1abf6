"""Tests for the dashboard's chart and search queries. All messages are synthetic."""

import itertools
import random
import re

import pytest
from chatweir.operators.suggestions import suggest_names
from chatweir.plans import dashboard
from chatweir.sources.landed import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    append_landed_file,
    get_query_plan,
    collect_rows,
    run_sql,
    make_df,
)


def make_chat_df(spark, messages):
    """Create a chat DataFrame from ``(channel, ts, text)`` tuples, reusing each text as the sender's nickname."""
    rows = [
        (n, channel, ts, "채팅", text, text)
        for n, (channel, ts, text) in enumerate(messages)
    ]
    return make_df(spark, "chat_messages", rows)


def ids(df):
    return [row.id for row in df.collect()]


def test_word_search_uses_saved_index(spark, tmp_path):
    texts = ["gg wp", "ggg", "GG", None]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [(n, "lofi", after_noon(n), None, None, text) for n, text in enumerate(texts)],
    )
    dashboard.message_search_index(spark, str(tmp_path), str(tmp_path))
    matches_df = dashboard.indexed_word_search(
        spark, str(tmp_path), str(tmp_path), "lofi", "Gg"
    )
    assert "In(id, [0,2])" in get_query_plan(matches_df)
    assert ids(matches_df) == [2, 0]
    assert dashboard.indexed_word_search(
        spark, str(tmp_path), str(tmp_path), "lofi", "g"
    ).isEmpty()


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left != right),
                )
            )
    return costs[-1]


def suggestions_by_brute_force(requested_names, message_counts):
    rows = []
    for name in set(requested_names) - set(message_counts) - {"", None}:
        ranked = sorted(
            (edit_distance(name.lower(), channel.lower()), -count, channel)
            for channel, count in message_counts.items()
        )
        suggestions = [
            (name, rank, channel, distance)
            for rank, (distance, _, channel) in enumerate(ranked[:3], 1)
            if distance <= 2
        ]
        rows += suggestions or [(name, 0, None, None)]
    return rows


def test_suggestions_match_brute_force_across_name_lengths(spark):
    rng = random.Random(5)
    alphabet = "abcdeF 가😀"

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", rng.choice(alphabet)])
                + name[position + rng.randrange(2) :]
            )
        return name

    message_counts = {
        "".join(rng.choices(alphabet, k=length)): rng.randint(1, 2)
        for length in [*range(20), 33] * 3
    }
    requested_names = [add_typos(name) for name in message_counts for _ in range(8)] + [
        None,
        "",
        "f",
    ]
    chat_df = make_chat_df(
        spark,
        [
            (name, NOON, "a")
            for name, count in message_counts.items()
            for _ in range(count)
        ],
    )
    requests_df = make_df(
        spark,
        "dashboard_requests",
        [(n, NOON, "counts", name, None) for n, name in enumerate(requested_names)],
    )
    assert_same_rows(
        suggest_names(requests_df, chat_df),
        suggestions_by_brute_force(requested_names, message_counts),
    )


def test_suggestions_match_brute_force_for_logged_requests(spark, sample_dir):
    requested_names = run_sql(
        sample_dir, "SELECT channel_name FROM dashboard_requests"
    )["channel_name"].to_pylist()
    counts_sql = "SELECT channel_name, count(*) FROM chat_messages WHERE channel_name IS NOT NULL GROUP BY ALL"
    expected = suggestions_by_brute_force(
        requested_names, dict(collect_rows(run_sql(sample_dir, counts_sql)))
    )
    assert_same_rows(dashboard.channel_name_suggestions(spark, sample_dir), expected)
