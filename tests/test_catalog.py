"""Tests for the catalog pipeline: snapshot, insert-only merge, shard balancing and shard files. Data is synthetic."""

import json
import logging
import random

import pyarrow as pa
import pytest

from chatweir.operators.dealing import deal_ties
from chatweir.operators.listings import total_viewers
from chatweir.operators.sharding import assign_shards, summarize_shards
from chatweir.plans import catalog, shards
from tests.support import (
    assert_same_rows,
    after_noon,
    list_files_recursively,
    append_landed_file,
    collect_rows,
    make_df,
)


def make_page(page_id, hour, *channel_ids, status=200):
    data = [
        {"channelId": name, "channelName": f"{name} 방송", "concurrentUserCount": 5}
        for name in channel_ids
    ]
    return (
        page_id,
        hour,
        after_noon(3600 * hour),
        status,
        json.dumps({"content": {"data": data}}),
    )


def make_catalog_df(spark, counts):
    return make_df(
        spark,
        "channel_catalog",
        [(n, f"id{n}", chr(65 + n % 26), 0, c) for n, c in enumerate(counts)],
    )


def assign_shards_greedily(counts, shard_count, min_followers):
    loads = [0] * shard_count
    sizes = [0] * shard_count
    assignments = []
    for seq, count in sorted(
        enumerate(count or 0 for count in counts), key=lambda entry: -entry[1]
    ):
        if count >= min_followers:
            shard = loads.index(min(loads))
            loads[shard] += count
            sizes[shard] += 1
            assignments.append((seq, shard, sizes[shard]))
    return assignments


@pytest.fixture
def data(tmp_path):
    data_dir = tmp_path / "data"
    append_landed_file(
        data_dir,
        "live_pages",
        [make_page(1, 0, "x", "y", "y"), make_page(2, 0, "lost", status=503)],
    )
    append_landed_file(data_dir, "follower_pages", [])
    return data_dir


def test_shard_balancing_matches_worked_example(spark):
    channels_df = make_catalog_df(spark, [9000, 8000, 7000, 7000, 5000, 4999, None])
    assert collect_rows(summarize_shards(assign_shards(channels_df, 2), 2)) == [
        (0, 16_000, 2, "A", 9000),
        (1, 20_000, 3, "B", 8000),
    ]
    assert collect_rows(summarize_shards(assign_shards(channels_df)))[5:] == [
        (n, 0, 0, None, None) for n in range(5, 10)
    ]


@pytest.mark.parametrize(
    ("shard_count", "minimum"), [(1, 1), (3, -5), (10, 0), (37, 2)]
)
def test_tie_group_assignment_matches_sequential_greedy(spark, shard_count, minimum):
    rng = random.Random(shard_count)
    counts = [rng.randrange(3000) for _ in range(12)] + rng.choices(
        [None, -1, 1, 2, 3, 7, 7, 7, 20], k=4000
    )
    assigned_df = assign_shards(make_catalog_df(spark, counts), shard_count, minimum)
    assert_same_rows(
        assigned_df.select("seq", "shard", "shard_pos"),
        assign_shards_greedily(counts, shard_count, minimum),
    )


@pytest.mark.parametrize("shard_count", [10, 2000])
def test_assignment_size_per_channel_is_bounded_regardless_of_shard_count(shard_count):
    tie_groups = [
        {"pool": 0, "tie": 1 + 2 * n, "weight": 9000 - n, "size": 2}
        for n in range(1500)
    ]
    assignment_batches = deal_ties(
        iter([pa.RecordBatch.from_pylist(tie_groups)]), shard_count
    )
    assert sum(batch.nbytes for batch in assignment_batches) <= 3000 * 40


@pytest.mark.parametrize("shard_count", [2, 700])
def test_large_and_singleton_tie_groups_match_sequential_greedy(spark, shard_count):
    rng = random.Random(shard_count)
    counts = [rng.randrange(10, 3000) for _ in range(2000)] + [7] * 25_000
    assigned_df = assign_shards(make_catalog_df(spark, counts), shard_count, 1)
    assert_same_rows(
        assigned_df.select("seq", "shard", "shard_pos"),
        assign_shards_greedily(counts, shard_count, 1),
    )


def test_shard_files_are_standalone_json_and_overwritten_on_rerun(spark, tmp_path):
    append_landed_file(
        tmp_path,
        "channel_catalog",
        [(n, f"id{n}", "방송", None, 5000 + n) for n in range(8)],
    )
    shards.build_shard_files(spark, str(tmp_path), str(tmp_path), shards=4)
    shards.build_shard_files(
        spark, str(tmp_path), str(tmp_path), shards=2, min_followers=5002
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    (text,) = [
        path.read_text("utf-8") for path in tmp_path.glob("shards/shard=0/part-*")
    ]
    assert (
        '{"channelName":"방송","channelId":"id7","concurrentUserCount":null,"followerCount":5007'
        in text
    )
    assert [entry["channelId"] for entry in json.loads(text)] == ["id7", "id4", "id3"]


def test_every_shard_has_channel_list_readable_by_collector(spark, tmp_path):
    append_landed_file(
        tmp_path,
        "channel_catalog",
        [(n, f"id{n}", "line\nbreak", None, 5000 + n) for n in range(3)],
    )
    shards.build_shard_files(spark, str(tmp_path), str(tmp_path))
    channel_lists = [
        json.loads(path.read_text("utf-8"))
        for path in sorted(tmp_path.glob("shards/shard=*/part-*"))
    ]
    assert list(map(len, channel_lists)) == [1, 1, 1, *[0] * 7]
    channels_df = shards.collector_channel_lists(
        spark, "", list_files=str(tmp_path / "shards")
    )
    assert_same_rows(
        channels_df, [(2 - n, 1, f"id{n}", "line\nbreak", 5000 + n) for n in range(3)]
    )


def test_all_malformed_channel_lists_are_reported(spark, tmp_path):
    # The JSON arrays are deliberately truncated.
    append_landed_file(
        tmp_path, "shard_files", [(n, "[" if n else "[]") for n in range(80)]
    )
    shards.collector_channel_lists(spark, str(tmp_path), output_dir=str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unreadable_lists")),
        [(n,) for n in range(1, 80)],
    )


def test_reads_single_shard_from_manually_maintained_files(spark, tmp_path, caplog):
    entries = [{"channelId": f"id{n}"} for n in range(120)]
    (tmp_path / "list_03.json").write_text(json.dumps([{}, *entries], indent=4))
    (tmp_path / "list_04.json").write_text(json.dumps(entries)[:-1])
    channels_df = shards.collector_channel_lists(
        spark, "", shard=3, list_files=str(tmp_path)
    )
    assert_same_rows(channels_df, [(3, n + 2, f"id{n}", None, None) for n in range(99)])
    assert shards.collector_channel_lists(
        spark, "", shard=4, list_files=str(tmp_path)
    ).isEmpty()
    assert "1 shard files do not parse" in caplog.text


def test_snapshot_is_overwritten_and_failed_pages_are_logged(
    spark, data, tmp_path, caplog
):
    first_snapshot_df = catalog.refresh_live_snapshot(spark, str(data), str(tmp_path))
    assert collect_rows(total_viewers(first_snapshot_df)) == [(15,)]
    assert "{503: 1}" in caplog.text
    append_landed_file(data, "live_pages", [make_page(3, 1, "z")])
    assert collect_rows(
        catalog.refresh_live_snapshot(spark, str(data), str(tmp_path))
    ) == [(1, "z", "z 방송", 5)]


@pytest.mark.parametrize(("once_per_id", "added"), [(False, [8, 9]), (True, [8])])
def test_merge_does_not_update_existing_rows(spark, data, once_per_id, added):
    append_landed_file(data, "channel_catalog", [(7, "x", "old name", 1, 6000)])
    merged_df = catalog.refresh_channel_catalog(
        spark, str(data), once_per_id=once_per_id
    )
    assert_same_rows(
        merged_df,
        [(7, "x", "old name", 1, 6000, False)]
        + [(n, "y", "y 방송", 5, 0, True) for n in added],
    )


def test_catalog_starts_empty_and_only_new_channels_trigger_a_write(
    spark, data, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "chatweir")
    catalog.refresh_channel_catalog(spark, str(data), str(tmp_path))
    initial_files = list_files_recursively(tmp_path / "catalog")
    catalog.refresh_channel_catalog(spark, str(data), str(tmp_path))
    assert list_files_recursively(tmp_path / "catalog") == initial_files
    assert "added 3 channels" in caplog.text and "added 0 channels" in caplog.text

    append_landed_file(data, "live_pages", [make_page(3, 1, "y", "z")])
    merged_df = catalog.refresh_channel_catalog(spark, str(data), str(tmp_path))
    assert_same_rows(
        merged_df.select("seq", "channel_id"), [(1, "x"), (2, "y"), (3, "y"), (4, "z")]
    )
    assert_same_rows(merged_df.filter("is_new").select("channel_id"), [("z",)])
