"""Tests for the relay check: per-batch efficiency and edge cases. All chat data is synthetic."""

import json
from pathlib import Path

from chatweir.functions.times import HOUR
from chatweir.plans import live
from chatweir.sources.versioned import VersionedTable
from chatweir.streaming import relay
from tests.support import (
    assert_same_rows,
    after_noon,
    make_frame,
    append_landed_file,
    lookup,
    make_record,
)


def run_relay_batch(spark, data_dir, frames, records):
    append_landed_file(data_dir, "channel_lookups", [lookup(0, 0)])
    append_landed_file(data_dir, "chat_frames", frames)
    append_landed_file(data_dir, "chat_topic", records)
    return live.stream_relay_check(
        spark, str(data_dir), str(data_dir / "output")
    ).select("frame_id", "relayed_at")


def test_batch_resolves_channel_names_once_per_message(spark, tmp_path, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_items_to_chat = relay.items_to_chat

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def spy_items_to_chat(items, names):
        messages_df = original_items_to_chat(items, names)
        return messages_df.mapInArrow(count_rows, messages_df.schema)

    monkeypatch.setattr(relay, "items_to_chat", spy_items_to_chat)
    result_df = run_relay_batch(
        spark, tmp_path, [make_frame(0, 0), make_frame(1, 10)], [make_record(0, 1)]
    )
    assert_same_rows(result_df, [(0, after_noon(1)), (1, None)])
    assert row_counter.value == 2


def test_batch_does_not_reread_its_own_records(spark, tmp_path, monkeypatch):
    input_files_by_table = {}
    original_append = VersionedTable.append

    def spy_append(table, rows, batch_id):
        input_files_by_table[Path(table.path).name] = rows.inputFiles()
        original_append(table, rows, batch_id)

    monkeypatch.setattr(VersionedTable, "append", spy_append)
    assert_same_rows(
        run_relay_batch(spark, tmp_path, [make_frame(0, 0)], [make_record(0, 1)]),
        [(0, after_noon(1))],
    )
    assert not [
        path
        for path in input_files_by_table["relay_verdicts"]
        if "relayed_records" in path
    ]


def test_handles_nulls_duplicates_and_late_rows_in_both_inputs(spark, tmp_path):
    null_message_frame = (
        1,
        "c",
        0,
        after_noon(20),
        json.dumps({"cmd": 93101, "bdy": [{"msg": None}]}),
    )
    null_timestamp_frame = (2, "c", 0, None, make_frame(2, 0)[-1])
    frames = [
        make_frame(0, 0),
        make_frame(0, 0),
        null_message_frame,
        null_timestamp_frame,
        (3, "c", 0, after_noon(0), None),
        make_frame(4, HOUR - 1),
        make_frame(5, 40),
    ]
    records = [
        make_record(0, 4),
        make_record(0, 4),
        make_record(1, 41),
        make_record(2, 65),
        (3, 0, None, None),
    ]
    result_df = run_relay_batch(spark, tmp_path, frames, records)
    assert_same_rows(
        result_df,
        [(0, after_noon(4)), (1, None), (2, None), (4, None), (5, after_noon(41))],
    )

    records = [
        make_record(4, 2),
        make_record(5, 20, nickname=None, msg=None),
        make_record(6, HOUR + 4),
        make_record(7, 43),
    ]
    result_df = run_relay_batch(
        spark,
        tmp_path,
        [make_frame(0, 0), make_frame(6, 60), make_frame(7, 59)],
        records,
    )
    expected = [
        (0, after_noon(2)),
        (1, after_noon(20)),
        (2, None),
        (4, after_noon(HOUR + 4)),
        (5, after_noon(41)),
        (6, after_noon(65)),
        (7, None),
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(run_relay_batch(spark, tmp_path, [], []), expected)
