"""Tests for live show recaps: lookup pruning and edge cases. All chat data is synthetic."""

import json

import pytest

from chatweir.functions.times import HOUR
from chatweir.operators import marts
from chatweir.plans.marts import show_chat_recap
from tests.support import (
    assert_same_rows,
    after_noon,
    make_frame,
    append_landed_file,
    settings,
)


def make_page(page_id, seconds, channels):
    listings = [
        {
            "channelId": channel,
            "concurrentUserCount": 10 * page_id + n,
            "liveTitle": f"title {page_id}.{n}",
        }
        for n, channel in enumerate(channels)
    ]
    return (
        page_id,
        0,
        after_noon(seconds),
        200,
        json.dumps({"content": {"data": listings}}),
    )


def test_listing_lookup_is_pruned_to_hours_with_chat(spark, tmp_path, monkeypatch):
    captured_lookups = []
    original_join_lookup = marts.join_lookup

    def spy_join_lookup(facts, lookup, *args, **kwargs):
        captured_lookups.append(lookup)
        return original_join_lookup(facts, lookup, *args, **kwargs)

    monkeypatch.setattr(marts, "join_lookup", spy_join_lookup)
    append_landed_file(
        tmp_path, "live_pages", [make_page(n, n * HOUR, "cdefghij") for n in range(6)]
    )
    append_landed_file(tmp_path, "chat_frames", [make_frame(0, 70, items=2)])
    recaps_df = show_chat_recap(spark, str(tmp_path))
    assert_same_rows(
        recaps_df,
        [
            (
                "c",
                after_noon(0),
                after_noon(5 * HOUR),
                "title 0.0",
                50,
                2,
                0,
                2,
                after_noon(60),
                2,
            )
        ],
    )
    assert [lookup.count() for lookup in captured_lookups] == [1]
    assert "live_title" not in captured_lookups[0].columns


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_recap_handles_nulls_duplicates_and_show_boundaries(spark, tmp_path, threshold):
    first_page = make_page(0, 0, ["c", None, "c", "quiet"])
    incomplete_page = (
        4,
        0,
        after_noon(5 * HOUR),
        200,
        json.dumps({"content": {"data": [{"channelId": "c"}, None]}}),
    )
    append_landed_file(
        tmp_path,
        "live_pages",
        [
            first_page,
            first_page,
            make_page(1, 3 * HOUR, "c"),
            (2, 0, after_noon(4 * HOUR), 500, None),
            incomplete_page,
        ],
    )

    donation_payload = json.dumps(
        {"cmd": 93102, "bdy": [{"uid": "anonymous"}, {"uid": None, "msg": None}]}
    )
    matched_frames = [
        make_frame(0, 0),
        make_frame(0, 0),
        (1, "c", 0, after_noon(60), donation_payload),
        make_frame(2, 2 * HOUR - 1),
        make_frame(3, 5 * HOUR - 1),
    ]
    unmatched_frames = [
        make_frame(4, -1),
        make_frame(5, 2 * HOUR),
        make_frame(6, 7 * HOUR),
        make_frame(7, 0, "other"),
        make_frame(8, 0, None),
    ]
    invalid_frames = [
        (9, "c", 0, None, donation_payload),
        (10, "c", 0, after_noon(0), None),
    ]
    append_landed_file(
        tmp_path,
        "chat_frames",
        [
            *matched_frames,
            *unmatched_frames,
            *invalid_frames,
            (11, "c", 0, after_noon(5 * HOUR), donation_payload),
        ],
    )

    expected = [
        (
            "c",
            after_noon(0),
            after_noon(3 * HOUR),
            "title 0.0",
            10,
            6,
            2,
            1,
            after_noon(0),
            2,
        ),
        (
            "c",
            after_noon(5 * HOUR),
            after_noon(5 * HOUR),
            None,
            None,
            2,
            2,
            0,
            after_noon(5 * HOUR),
            2,
        ),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(show_chat_recap(spark, str(tmp_path)), expected)
