"""Boundary tests for reports, with hand-computed expected results. All chat data is synthetic."""

from collections import Counter
from datetime import date

import pytest

from chatweir.cli import discover_jobs
from chatweir.functions.senders import ANONYMOUS_NICKNAME, CHAT, DONATION
from chatweir.functions.times import DAY, HOUR
from tests.support import assert_same_rows, after_noon, append_landed_file

# Sunday 30 March ends in Seoul three hours after the tests' base timestamp (noon).
MIDNIGHT = 3 * HOUR
SUNDAY = date(2025, 3, 30)
MONDAY = date(2025, 3, 31)


def make_message(seconds, nickname="kim", msg="gg", channel="lofi", kind=CHAT):
    return (
        channel,
        None if seconds is None else after_noon(seconds),
        kind,
        nickname,
        msg,
    )


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, messages):
        append_landed_file(
            tmp_path,
            "chat_messages",
            [(n, *message) for n, message in enumerate(messages)],
        )
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_report


def test_reply_must_mention_another_user_active_in_channel_within_five_minutes(report):
    replies = [make_message(0, "lee", "@kim"), make_message(300, None, "@kim\thi")]
    mentions = [
        make_message(301, "lee", "@kim"),
        make_message(1, "lee", "@Kim"),
        make_message(2, "lee", "@lee"),
        make_message(3, "lee", "@park"),
    ]
    non_mentions = [
        make_message(0),
        make_message(4, "lee", "@ kim"),
        make_message(5, "lee", "hi @kim"),
        make_message(MIDNIGHT - 1),
    ]
    other_channel_or_date = [
        make_message(0, "park", channel="jazz"),
        make_message(MIDNIGHT, "lee", "@kim"),
        make_message(None, "lee", "@kim"),
    ]
    assert_same_rows(
        report(
            "chat_interaction_rate",
            replies + mentions + non_mentions + other_channel_or_date,
        ),
        [
            ("lofi", SUNDAY, 10, 6, 2, 0.2),
            ("lofi", MONDAY, 1, 1, 1, 1.0),
            ("jazz", SUNDAY, 1, 0, 0, 0.0),
        ],
    )


def test_burst_requires_five_messages_and_four_times_the_thirty_window_average(report):
    counts_by_channel = {
        "equal": {-300: 45, 0: 3, 9: 3},
        "short": {-300: 46, 0: 6},
        "forgotten": {-301: 99, 0: 5},
        "split": {9: 4, 10: 4},
    }
    messages = [
        make_message(second, channel=name)
        for name, counts in counts_by_channel.items()
        for second in Counter(counts).elements()
    ]
    first_windows = [
        ("equal", after_noon(-300), 45, 0.0),
        ("short", after_noon(-300), 46, 0.0),
        ("forgotten", after_noon(-310), 99, 0.0),
    ]
    assert_same_rows(
        report("chat_burst_highlights", messages),
        [
            *first_windows,
            ("equal", after_noon(0), 6, 1.5),
            ("forgotten", after_noon(0), 5, 0.0),
        ],
    )


def test_cohorts_start_on_local_monday_and_omit_inactive_weeks(report):
    kim_messages = [
        make_message(MIDNIGHT - 1),
        make_message(MIDNIGHT),
        make_message(MIDNIGHT + 1),
        make_message(MIDNIGHT + 14 * DAY),
    ]
    other_messages = [
        make_message(0, "lee"),
        make_message(MIDNIGHT, "park"),
        make_message(0, ANONYMOUS_NICKNAME),
        make_message(0, None),
        make_message(None, "choi"),
    ]
    week = date(2025, 3, 24)
    first_cohort = [
        ("lofi", week, 0, 2, 2, 1.0),
        ("lofi", week, 1, 2, 1, 0.5),
        ("lofi", week, 3, 2, 1, 0.5),
    ]
    assert_same_rows(
        report("chatter_retention_cohorts", kim_messages + other_messages),
        [*first_cohort, ("lofi", MONDAY, 0, 1, 1, 1.0)],
    )


def test_flood_requires_three_identical_messages_at_most_ten_seconds_apart(report):
    messages = [make_message(second) for second in (0, 10, 20, 31, 32)] + [
        make_message(5, msg="other"),
        make_message(33, msg="GG"),
    ]
    messages += (
        [make_message(50, msg="")] * 3
        + [make_message(50, ANONYMOUS_NICKNAME)] * 3
        + [make_message(50, msg=None)] * 3
    )
    assert_same_rows(
        report("repeat_message_floods", messages),
        [
            ("lofi", "kim", "gg", after_noon(0), after_noon(20), 3),
            ("lofi", "kim", "", after_noon(50), after_noon(50), 3),
        ],
    )


def test_returning_donor_requires_donations_on_different_local_dates(report):
    donations = [
        (MIDNIGHT - 1, "kim"),
        (MIDNIGHT, "kim"),
        (0, "lee"),
        (1, "lee"),
        (None, "lee"),
        (0, None),
    ]
    messages = [
        make_message(*donation, kind=DONATION)
        for donation in (*donations, (0, ANONYMOUS_NICKNAME))
    ]
    assert_same_rows(
        report(
            "donation_summary",
            [*messages, make_message(DAY, "lee"), make_message(0, channel="jazz")],
        ),
        [("lofi", 7, 1, 2, 1, 7 / 8), ("jazz", 0, 0, 0, 0, 0.0)],
    )
