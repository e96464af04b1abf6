"""Tests for the error bounds of approximate aggregations and for channel score ranking."""

import random

import pytest
from pyspark.sql.functions import desc

from chatweir.functions.times import DAY
from chatweir.plans import activity
from chatweir.plans.sql import load_statement
from tests.support import after_noon, append_landed_file


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic chat data whose chatter and term cardinalities exceed the sketch capacity."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(6)
    rows = [
        (
            n,
            "lofi",
            after_noon(n % 3 * 4 * DAY),
            None,
            f"u{rng.randrange(90_000)}",
            f"w{int(rng.paretovariate(0.3))} x{n}",
        )
        for n in range(120_000)
    ]
    append_landed_file(data_dir, "chat_messages", rows)
    return str(data_dir)


def test_channel_score_ranks_retention_above_spam_volume(spark, tmp_path):
    # Synthetic channels: the same chatters on three days, new chatters each day, a single spammer, and no chatters.
    visits = [("regulars", day, f"u{n}") for day in range(3) for n in range(40)]
    visits += [
        ("passers-by", day, f"u{day}-{n}") for day in range(3) for n in range(40)
    ]
    visits += [("flooded", 0, "bot")] * 2000 + [("deserted", 0, None)]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [
            (n, c, after_noon(day * DAY), "채팅", nickname, "gg")
            for n, (c, day, nickname) in enumerate(visits)
        ],
    )
    append_landed_file(tmp_path, "live_pages", [])
    ranked = (
        activity.channel_score(spark, str(tmp_path)).orderBy(desc("score")).collect()
    )
    assert [row.channel_name for row in ranked] == [
        "regulars",
        "passers-by",
        "flooded",
        "deserted",
    ]
    components = [40 / (40 + 50), (120 / 130) / (120 / 130 + 3), 0.8 / (0.8 + 0.4)]
    assert ranked[0].score == round(
        100 * (0.3 * components[0] + 0.2 * components[1] + 0.2 * components[2]) / 0.8, 2
    )
    assert ranked[-1].score == 0
