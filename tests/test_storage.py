"""Tests for table storage: atomic commits, idempotent reruns, and cleanup limited to the current run's files."""

import logging
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import upper

from chatweir.cli import discover_jobs
from chatweir.functions.times import DAY
from chatweir.operators.frames import extract_valid_items
from chatweir.operators.marts import with_live_show
from chatweir.plans import dashboard, marts
from chatweir.sources.landed import read_table
from chatweir.sources.versioned import ConcurrentModificationError, VersionedTable
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    after_noon,
    append_landed_file,
    make_record,
    collect_rows,
    settings,
    make_df,
)

SCHEMA = "value string, part bigint"


def open_table(spark, table_dir):
    return VersionedTable(spark, str(table_dir), SCHEMA, "part")


def make_message(message_id, seconds):
    """Build a synthetic chat_messages row."""
    return (
        message_id,
        "lofi",
        None if seconds is None else after_noon(seconds),
        "채팅",
        "kim",
        "gg",
    )


def shout(rows):
    return rows.withColumn("value", upper("value"))


@pytest.fixture
def table(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(make_df(spark, SCHEMA, [("a", 1), ("b", -2), ("c", None)]))
    return table


def test_rewrite_preserves_concurrent_appends(spark, tmp_path, table):
    def transform_with_concurrent_append(rows):
        open_table(spark, tmp_path).append(make_df(spark, SCHEMA, [("late", 1)]))
        return shout(rows)

    table.rewrite([1, None], transform_with_concurrent_append)
    assert table.partitions() == {1, -2, None}
    assert_same_rows(table.read(), [("A", 1), ("late", 1), ("b", -2), ("C", None)])


def test_concurrent_rewrite_of_same_partition_is_rejected(spark, tmp_path, table):
    def transform_with_concurrent_rewrite(rows):
        open_table(spark, tmp_path).rewrite([1], shout)
        return rows

    with pytest.raises(ConcurrentModificationError):
        table.rewrite([1], transform_with_concurrent_rewrite)
    assert_same_rows(table.read([1]), [("A", 1)])


def test_append_skips_replayed_batch_and_rejects_batch_from_another_checkpoint(
    spark, table
):
    batch_df = make_df(spark, SCHEMA, [("d", 3)])
    table.append(batch_df, batch_id=4)
    table.append(batch_df, batch_id=4)
    assert table.read([3]).count() == 1
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(batch_df, batch_id=0)


def test_sweep_deletes_only_files_written_by_current_run(
    spark, tmp_path, table, caplog
):
    table.rewrite([1], shout)
    table.sweep(grace_seconds=600)
    assert len(list(tmp_path.rglob("part=1"))) == 2
    table.sweep()
    assert len(list(tmp_path.rglob("part=1"))) == 1

    (previous_run_dir,) = tmp_path.rglob("part=-2")
    reopened_table = open_table(spark, tmp_path)
    reopened_table.rewrite([-2], shout)
    reopened_table.sweep()
    assert previous_run_dir.exists() and str(previous_run_dir) in caplog.text


def test_new_reader_loads_latest_version(spark, tmp_path, table):
    for count in range(1, 7):
        table.append(make_df(spark, SCHEMA, [("more", 9)]))
        assert open_table(spark, tmp_path).read([9]).count() == count


def test_mart_rebuild_overwrites_only_requested_date(spark, tmp_path):
    append_landed_file(
        tmp_path, "chat_messages", [make_message(1, 0), make_message(2, DAY)]
    )
    marts.chatter_daily_mart(spark, str(tmp_path), str(tmp_path))
    append_landed_file(
        tmp_path, "chat_messages", [make_message(3, -1), make_message(4, DAY)]
    )
    mart_df = marts.chatter_daily_mart(
        spark, str(tmp_path), str(tmp_path), day=date(2025, 3, 30)
    )
    assert_same_rows(mart_df.select("message_ids"), [([3, 1],), ([2],)])


def test_rebuilding_a_date_without_chat_clears_it(spark, tmp_path):
    append_landed_file(
        tmp_path / "before", "chat_messages", [make_message(1, 0), make_message(2, DAY)]
    )
    append_landed_file(tmp_path / "after", "chat_messages", [make_message(2, DAY)])
    marts.chatter_daily_mart(spark, str(tmp_path / "before"), str(tmp_path))
    mart_df = marts.chatter_daily_mart(
        spark, str(tmp_path / "after"), str(tmp_path), day=date(2025, 3, 30)
    )
    assert_same_rows(mart_df.select("message_ids"), [([2],)])


def test_daily_upsert_backfills_from_given_date(spark, tmp_path):
    append_landed_file(
        tmp_path, "chat_messages", [make_message(1, -DAY), make_message(2, 0)]
    )
    append_landed_file(tmp_path, "chat_topic", [])
    marts.channel_daily_mart_upsert(spark, str(tmp_path), str(tmp_path))
    append_landed_file(tmp_path, "chat_messages", [make_message(-1, -DAY)])
    mart_df = marts.channel_daily_mart_upsert(
        spark, str(tmp_path), str(tmp_path), since=date(2025, 3, 29)
    )
    assert_same_rows(mart_df.select("message_count"), [(2,), (1,)])


def test_word_index_is_range_partitioned(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dashboard.message_search_index(spark, sample_dir, str(tmp_path))
    files = sorted(tmp_path.glob("word_index/*.parquet"))
    keys = [
        key
        for path in files
        for key in collect_rows(pq.read_table(path, columns=["channel_name", "term"]))
    ]
    assert len(files) > 1 and keys == sorted(keys)


def test_daily_upsert_includes_topic_records_and_new_table_rows(spark, tmp_path):
    append_landed_file(
        tmp_path, "chat_messages", [make_message(1, -DAY), make_message(2, 0)]
    )
    append_landed_file(
        tmp_path,
        "chat_topic",
        [make_record(0, 0), make_record(1, 5), make_record(2, 6, nickname="lee")],
    )
    mart_df = marts.channel_daily_mart_upsert(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(mart_df.select("message_count", "chatter_count"), [(1, 1), (3, 2)])
    assert any(
        "write=append" in path and "2025-03-29" in path for path in mart_df.inputFiles()
    )

    append_landed_file(
        tmp_path,
        "chat_messages",
        [make_message(3, 5), make_message(4, DAY), make_message(5, 2 * DAY)],
    )
    mart_df = marts.channel_daily_mart_upsert(spark, str(tmp_path), str(tmp_path))
    assert_matches_statement(mart_df, tmp_path, "channel_daily_mart_upsert")
