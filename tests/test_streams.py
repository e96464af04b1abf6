"""Tests for streaming jobs with out-of-order input, crashes and restarts. All chat data is synthetic."""

import json
import logging
import random
import re
import time

import pytest

from chatweir.cli import discover_jobs
from chatweir.plans import collection, live
from chatweir.sources.database import ChatDatabase
from chatweir.sources.topic import FolderTopic, open_topic
from chatweir.streaming import runner
from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    make_frame,
    append_landed_file,
    lookup,
    make_record,
)


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def uncommit_last_batches(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between a batch's write and its commit."""
    for commits_dir in output_dir.rglob("commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        for checksum in commits_dir.glob(f"*{latest_commit.name}.crc"):
            checksum.unlink()


def test_windows_are_marked_final_and_still_count_late_records(spark, data, output):
    def ingest_and_get_first_window(*seconds):
        append_landed_file(
            data, "chat_topic", [make_record(second, second) for second in seconds]
        )
        counts_df = live.stream_final_window_counts(
            spark, str(data), str(output), lateness_seconds=600
        )
        return (
            counts_df.orderBy("window_start")
            .select("message_count", "late_count", "is_final")
            .first()
        )

    assert ingest_and_get_first_window(0, 899) == (1, 0, False)
    assert ingest_and_get_first_window(1, 900) == (2, 0, True)
    assert ingest_and_get_first_window(2, 30 * 86_400) == (3, 1, True)
    assert ingest_and_get_first_window(3, 4) == (5, 3, True)


def test_lookup_arriving_mid_stream_applies_to_subsequent_frames(
    spark, data, output, monkeypatch, caplog
):
    original_publish = FolderTopic.publish_batch

    def publish_and_append_lookup(topic, envelopes, batch_id):
        original_publish(topic, envelopes, batch_id)
        append_landed_file(
            data, "channel_lookups", [lookup(1 + batch_id, 5, "new", "jazz")]
        )

    monkeypatch.setattr(FolderTopic, "publish_batch", publish_and_append_lookup)
    append_landed_file(data, "channel_lookups", [lookup(0, 0)])
    append_landed_file(
        data,
        "chat_frames",
        [make_frame(10, 0, items=3), make_frame(20, 1, "new", shard=4, items=2)],
    )
    time.sleep(0.05)
    append_landed_file(
        data,
        "chat_frames",
        [make_frame(30, 6, "new", shard=4, items=2), make_frame(40, 7)],
    )
    published_df = collection.collect_frames_to_topic(
        spark, str(data), str(output), rate_limit=1
    )
    assert dict(published_df.groupBy("frame_id").count().collect()) == {
        10: 3,
        30: 2,
        40: 1,
    }
    assert "2 messages are not published" in caplog.text
    envelopes_df = open_topic(None, str(output)).read(spark)
    offsets_df = envelopes_df.selectExpr(
        "topic_partition", "topic_offset", "headers.frame_id"
    )
    assert_same_rows(
        offsets_df,
        [
            (0, 0, "10"),
            (0, 1, "10"),
            (0, 2, "10"),
            (0, 3, "40"),
            (4, 0, "30"),
            (4, 1, "30"),
        ],
    )


def test_messages_are_buffered_until_channel_name_is_resolved(spark, data, output):
    def run_collector():
        result_df = collection.collect_with_live_lookups(spark, str(data), str(output))
        return result_df.select("frame_id", "lookup_id", "channel_name", "published_at")

    append_landed_file(data, "channel_lookups", [])
    append_landed_file(
        data, "chat_frames", [make_frame(1, 0), make_frame(2, 0, "nameless", items=2)]
    )
    pending_rows = [(2, None, None, None)] * 2
    assert_same_rows(run_collector(), [(1, None, None, None), *pending_rows])

    append_landed_file(
        data,
        "channel_lookups",
        [lookup(7, 10), lookup(8, 10, name="lofi 2"), lookup(9, 4000, name="jazz")],
    )
    append_landed_file(
        data,
        "chat_frames",
        [make_frame(3, 10), make_frame(4, 3999), make_frame(5, 4000)],
    )
    resolved_rows = [
        (1, 7, "lofi", after_noon(10)),
        (3, 8, "lofi 2", after_noon(10)),
        (4, 8, "lofi 2", after_noon(3999)),
        (5, 9, "jazz", after_noon(4000)),
    ]
    assert_same_rows(run_collector(), resolved_rows + pending_rows)
    uncommit_last_batches(output)
    assert_same_rows(run_collector(), resolved_rows + pending_rows)
    assert_same_rows(spark.read.parquet(str(output / "held_counts")), [("nameless", 2)])


def test_republishing_does_not_duplicate_messages(spark, data, output):
    for count in (2, 3):
        append_landed_file(
            data,
            "chat_messages",
            [(10 * count + n, "lofi", NOON, None, "kim", "gg") for n in range(count)],
        )
        published_df = collection.republish_chat_history(spark, str(data), str(output))
    assert sorted(row.id for row in published_df.collect()) == [20, 21, 30, 31, 32]


def test_deduplicates_by_sender_timestamp_despite_extreme_clock_skew(
    spark, data, output
):
    sender_timestamps = [2**62, 2**62 + 1, *(n * 10**11 for n in range(200))]
    payload = json.dumps(
        {
            "cmd": 93101,
            "bdy": [{"msg": "gg", "msgTime": millis} for millis in sender_timestamps],
        }
    )
    for frame_id in range(2):
        append_landed_file(data, "chat_frames", [(frame_id, "c", 0, NOON, payload)])
    assert (
        live.stream_dedupe_messages(spark, str(data), str(output), rate_limit=1).count()
        == 202
    )
    assert len(list(output.glob("unique_messages/data/*/ring_day=*"))) <= 64


def test_create_statement_matches_jdbc_dialect(spark):
    assert (
        "nickname VARCHAR(255)"
        in ChatDatabase(spark, "jdbc:mysql://db.example/chat").create_statement()
    )
    with pytest.raises(ValueError):
        ChatDatabase(spark, "jdbc:unknown:chat").create_statement()


def test_collector_logs_parse_failures(spark, data, caplog):
    caplog.set_level(logging.INFO, "chatweir")
    # Both frames are intentionally malformed.
    payloads = ["{cut", '{"cmd": 93101, "bdy": [{"profile": "{cut", "msg": "a"}]}']
    append_landed_file(
        data,
        "chat_frames",
        [(n, "c", 0, NOON, payload) for n, payload in enumerate(payloads)],
    )
    append_landed_file(
        data,
        "channel_lookups",
        [(0, "c", NOON, 200, '{"content": {"channelName": "lofi"}}')],
    )
    assert collection.collect_frames_to_topic(spark, str(data)).isEmpty()
    assert "'unreadable': 1" in caplog.text and "'bad_profile': 1" in caplog.text


def test_late_record_merges_sessions_without_rewriting_older_partitions(
    spark, data, output
):
    append_landed_file(
        data,
        "chat_topic",
        [make_record(0, -9000), make_record(1, -601), make_record(2, 599)],
    )
    oldest_file = min(
        live.stream_chatter_sessions(spark, str(data), str(output)).inputFiles()
    )
    append_landed_file(data, "chat_topic", [make_record(3, -1)])
    sessions_df = live.stream_chatter_sessions(spark, str(data), str(output))
    assert_same_rows(
        sessions_df,
        [
            ("lofi", "kim", after_noon(-9000), after_noon(-9000), 1),
            ("lofi", "kim", after_noon(-601), after_noon(599), 3),
        ],
    )
    assert oldest_file in sessions_df.inputFiles()


def test_silence_alerts_are_raised_closed_and_retracted(spark, data, output):
    def ingest_and_get_alerts(*events):
        append_landed_file(
            data,
            "chat_frames",
            [
                (second, channel, 0, after_noon(second), None)
                for channel, second in events
            ],
        )
        return live.stream_silence_alerts(spark, str(data), str(output)).drop("shard")

    assert_same_rows(ingest_and_get_alerts(("a", 0), ("b", 300)), [])
    assert_same_rows(
        ingest_and_get_alerts(("b", 900)),
        [("a", after_noon(0), None), ("b", after_noon(300), after_noon(900))],
    )
    final_alerts = [
        ("a", after_noon(0), after_noon(90_000)),
        ("b", after_noon(900), None),
    ]
    assert_same_rows(
        ingest_and_get_alerts(("a", 90_000)),
        [*final_alerts, ("b", after_noon(300), after_noon(900))],
    )
    assert_same_rows(ingest_and_get_alerts(("b", 600)), final_alerts)


def test_append_stream_compacts_its_output_table(spark, data, output, monkeypatch):
    monkeypatch.setattr(runner, "APPENDS_PER_COMPACTION", 3)
    for batch in range(3):
        items = [
            {"uid": "u", "msg": "gg", "msgTime": millis} for millis in range(batch + 1)
        ]
        append_landed_file(
            data,
            "chat_frames",
            [(batch, "c", 0, NOON, json.dumps({"cmd": 93101, "bdy": items}))],
        )
    messages_df = live.stream_dedupe_messages(
        spark, str(data), str(output), rate_limit=1
    )
    assert messages_df.count() == 3 and len(messages_df.inputFiles()) == 1
