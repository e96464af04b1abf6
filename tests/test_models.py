"""Tests that the models outperform simple baselines on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatweir.functions.times import DAY
from chatweir.learning import topics
from chatweir.plans import models
from chatweir.plans.models import TRAIN_UNTIL
from chatweir.plans.sql import load_statement
from chatweir.session import get_shared_folder
from chatweir.sources.files import OwnFolder
from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    append_landed_file,
    collect_rows,
    run_sql,
    make_df,
)

CHAT = f"({load_statement('local_chat')})"
CHATTER_MESSAGES = (
    f"{CHAT} WHERE chatter IS NOT NULL AND channel_name IS NOT NULL AND ts IS NOT NULL"
)
EARLY = after_noon(-10 * DAY)


def read_report(output_dir, name):
    return pq.read_table(output_dir / name).to_pylist()[0]


def test_mood_classifier_beats_majority_class_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    predictions = dict(
        models.chat_mood_classifier(spark, sample_dir, str(tmp_path))
        .select("id", "mood")
        .collect()
    )
    holdout_sql = f"""
        SELECT DISTINCT id, mood FROM mood_labels JOIN chat_messages ON id = message_id
        WHERE mood IS NOT NULL AND msg IS NOT NULL AND ts >= '{TRAIN_UNTIL}'
    """
    labels = collect_rows(run_sql(sample_dir, holdout_sql))
    accuracy = sum(
        predictions[message_id] == mood for message_id, mood in labels
    ) / len(labels)
    assert (
        accuracy
        >= max(Counter(mood for _, mood in labels).values()) / len(labels) + 0.3
    )
    assert read_report(tmp_path, "mood_accuracy")["accuracy"] == pytest.approx(accuracy)
    shares = pq.read_table(tmp_path / "mood_shares").to_pandas()
    assert np.allclose(
        shares.groupby(["channel_name", "window_start"]).mood_share.sum(), 1
    )


def test_holdout_labels_do_not_leak_into_mood_model(spark, tmp_path):
    # Synthetic messages; the only usable label before the training cutoff is "sad".
    texts = [(EARLY, "ㅠㅠ"), (NOON, "lol"), (None, "lol"), (NOON, ""), (EARLY, None)]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [(n, None, ts, None, None, msg) for n, (ts, msg) in enumerate(texts)],
    )
    append_landed_file(
        tmp_path,
        "mood_labels",
        [
            (0, "sad"),
            (0, None),
            (1, "amused"),
            (2, "amused"),
            (4, "amused"),
            (9, "amused"),
        ],
    )
    predictions_df = models.chat_mood_classifier(spark, str(tmp_path)).select(
        "id", "mood"
    )
    assert_same_rows(
        predictions_df, [(0, "sad"), (1, "sad"), (2, "sad"), (3, "sad"), (4, None)]
    )


def test_identical_chatters_share_a_segment(spark, tmp_path):
    append_landed_file(
        tmp_path,
        "chat_messages",
        [(n, "lofi", NOON, None, f"u{n % 3}", None) for n in range(9)],
    )
    assert (
        collect_rows(models.chatter_segments(spark, str(tmp_path)).select("segment_no"))
        == [(0,)] * 3
    )


def test_forecasts_beat_naive_baseline_with_fifty_training_windows(
    spark, sample_dir, tmp_path
):
    subset_sql = f"""
        SELECT id, channel_name, ts, chat_type, nickname, msg FROM {CHAT}
        QUALIFY ts >= '{TRAIN_UNTIL}'
             OR dense_rank() OVER (PARTITION BY ts < '{TRAIN_UNTIL}' ORDER BY window_start DESC, channel_name) <= 50
    """
    append_landed_file(
        tmp_path, "chat_messages", collect_rows(run_sql(sample_dir, subset_sql))
    )
    models.chat_volume_forecast(spark, str(tmp_path), str(tmp_path))
    metrics = read_report(tmp_path, "forecast_errors")
    assert (
        metrics["forecasts"] >= 500
        and metrics["mean_error"] <= 0.97 * metrics["last_count_error"]
    )


def test_future_data_does_not_leak_into_forecasts(spark, tmp_path):
    rng = random.Random(8)
    seconds = [
        start + rng.randrange(DAY // 2)
        for start in (-10 * DAY, -DAY)
        for _ in range(600)
    ] + [-1, 0]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [
            (n, "lofi", after_noon(second), None, None, None)
            for n, second in enumerate(seconds)
        ],
    )
    initial_forecasts = collect_rows(
        models.chat_volume_forecast(spark, str(tmp_path)).drop("next_count")
    )
    append_landed_file(
        tmp_path,
        "chat_messages",
        [(-n, "lofi", after_noon(n), None, None, None) for n in range(1, 200)],
    )
    assert_same_rows(
        models.chat_volume_forecast(spark, str(tmp_path)).drop("next_count"),
        initial_forecasts,
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    train_visits = defaultdict(set)
    holdout_visits = defaultdict(set)
    visits_sql = f"SELECT DISTINCT nickname, channel_name, ts < '{TRAIN_UNTIL}' FROM {CHATTER_MESSAGES}"
    for nickname, channel, is_train in collect_rows(run_sql(sample_dir, visits_sql)):
        (train_visits if is_train else holdout_visits)[nickname].add(channel)
    chatter_counts = Counter(
        channel for channels in train_visits.values() for channel in channels
    )
    channels_by_popularity = sorted(
        chatter_counts, key=lambda channel: (-chatter_counts[channel], channel)
    )

    recommendations = defaultdict(dict)
    for nickname, rank, channel in collect_rows(
        models.channel_recommendations(spark, sample_dir, str(tmp_path))
    ):
        recommendations[nickname][channel] = rank
    assert recommendations.keys() == train_visits.keys()
    outcomes = []
    for nickname, visited in train_visits.items():
        candidates = [
            channel for channel in channels_by_popularity if channel not in visited
        ]
        assert (
            sorted(recommendations[nickname].values())
            == [1, 2, 3, 4, 5][: len(candidates)]
        )
        assert recommendations[nickname].keys() <= set(candidates)
        if relevant := holdout_visits[nickname].intersection(candidates):
            outcomes.append(
                (
                    not relevant.isdisjoint(recommendations[nickname]),
                    not relevant.isdisjoint(candidates[:5]),
                )
            )
    hit_rate, popularity_hit_rate = np.mean(outcomes, axis=0)
    assert hit_rate > popularity_hit_rate
    metrics = read_report(tmp_path, "hit_rates")
    assert list(metrics.values()) == pytest.approx(
        [len(outcomes), hit_rate, popularity_hit_rate]
    )


def test_recommends_all_unvisited_channels_when_few_remain(spark, tmp_path):
    visits = [("bot", c, EARLY) for c in "abc"] + [
        ("kim", "a", EARLY),
        ("kim", "new", NOON),
        (None, "d", EARLY),
    ]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [
            (n, c, ts, None, nickname, None)
            for n, (nickname, c, ts) in enumerate(visits)
        ],
    )
    assert_same_rows(
        models.channel_recommendations(spark, str(tmp_path)),
        [("kim", 1, "b"), ("kim", 2, "c")],
    )


def test_topic_model_recovers_ground_truth_topics(spark, tmp_path):
    # Synthetic chat: even and odd channels use separate vocabularies, apart from the shared term "gg".
    rng = random.Random(9)
    texts = [(n % 40, f"gg {'xy'[n % 2]}{rng.randrange(20)}") for n in range(1200)] + [
        (40, "gg"),
        (41, None),
    ]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [(n, str(c), NOON, None, f"u{n}", text) for n, (c, text) in enumerate(texts)],
    )
    topic_mixes = models.chat_topics(spark, str(tmp_path), topic_count=2).toPandas()
    assert np.allclose(topic_mixes.groupby("channel_name").topic_share.sum(), 1)
    dominant_topics = topic_mixes[
        (topic_mixes.topic_share > 0.5) & (topic_mixes.channel_name != "40")
    ]
    assert len(dominant_topics) == 40
    for row in dominant_topics.itertuples():
        assert {term[0] for term in row.topic_terms} == {
            "xy"[int(row.channel_name) % 2]
        }


def test_topic_model_separates_topics_with_overlapping_vocabularies(spark, tmp_path):
    # Synthetic chat: each of three topics has ten unique terms and ten terms shared by all topics.
    rng = random.Random(3)
    texts = [
        (n % 60, f"{rng.choice(['xyz'[n % 3], 'all'])}{rng.randrange(10)} rare{n}")
        for n in range(2400)
    ]
    append_landed_file(
        tmp_path,
        "chat_messages",
        [(n, str(c), NOON, None, f"u{n}", text) for n, (c, text) in enumerate(texts)],
    )
    dominant_topics = (
        models.chat_topics(spark, str(tmp_path), topic_count=3)
        .where("topic_share > 0.5")
        .collect()
    )
    assert len(dominant_topics) == 60
    assert all(
        {term[0] for term in row.topic_terms} == {"xyz"[int(row.channel_name) % 3]}
        for row in dominant_topics
    )


def test_topic_fit_writes_less_than_one_double_per_document_term_and_topic(
    spark, monkeypatch
):
    # Synthetic chat: each of 100 channels uses 500 terms from a shared 600-term vocabulary.
    rng = random.Random(5)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(600), 500)) for _ in range(100)
    ]
    chat_df = make_df(
        spark,
        "chat_messages",
        [(n, str(n), NOON, None, "kim", text) for n, text in enumerate(texts)],
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    file_sizes = {}
    original_discard = OwnFolder.discard
    existing_files = set(shared_dir.rglob("part-*"))

    def record_file_sizes():
        file_sizes.update(
            {
                path: path.stat().st_size
                for path in set(shared_dir.rglob("part-*")) - existing_files
            }
        )

    monkeypatch.setattr(
        OwnFolder, "discard", lambda self: (record_file_sizes(), original_discard(self))
    )
    topic_mixes_df = topics.compute_topic_mixes(chat_df)
    record_file_sizes()
    assert topic_mixes_df.count() == 100 * 10
    assert 0 < sum(file_sizes.values()) < 100 * 500 * 10 * 8


def test_blockwise_topic_fit_matches_full_matrix_fit(spark, monkeypatch):
    # Synthetic chat: every channel has more terms than fit in one block, and each message contains its term twice.
    sender_counts = np.random.default_rng(2).integers(0, 4, (6, 40))
    messages = [
        (c, f"u{u}", f"w{w} W{w}")
        for (c, w), count in np.ndenumerate(sender_counts)
        for u in range(count)
    ]
    chat_df = make_df(
        spark,
        "chat_messages",
        [(n, str(c), NOON, None, *rest) for n, (c, *rest) in enumerate(messages)],
    )
    features = {}

    def cluster_by_channel_name(features_df, *_):
        features.update(
            {
                int(row.channel_name): row.features.toArray()
                for row in features_df.collect()
            }
        )
        return features_df.selectExpr(
            "channel_name", "local_date", "int(channel_name) % 3 AS topic_no"
        )

    monkeypatch.setattr(topics, "_clusters", cluster_by_channel_name)
    topic_mixes = (
        topics.compute_topic_mixes(chat_df, topics=3, passes=2, block_uses=20)
        .orderBy("channel_name", "topic_no")
        .collect()
    )

    doc_freq = (sender_counts > 0).sum(axis=0)
    weights = np.log2(1 + sender_counts) * (
        0.1 + (1 - 1 / doc_freq) * np.log2(6 / doc_freq)
    )
    term_hashes = np.ravel(
        collect_rows(spark.range(40).selectExpr("xxhash64(concat('w', id))"))
    )
    hashed_features = (weights * np.sign(term_hashes)) @ np.eye(256)[term_hashes % 256]
    assert np.allclose(
        [features[c] for c in range(6)],
        hashed_features / np.linalg.norm(hashed_features, axis=1, keepdims=True),
    )
    topic_scores = np.eye(3)[np.arange(6) % 3, None] + 0.1 / 3
    for _ in range(3):
        soft_counts = (
            weights[..., None] * topic_scores / topic_scores.sum(axis=2, keepdims=True)
        )
        topic_scores = (
            soft_counts.sum(axis=1, keepdims=True)
            * soft_counts.sum(axis=0)
            / soft_counts.sum(axis=(0, 1))
        )
    expected_shares = soft_counts.sum(axis=1) / weights.sum(axis=1, keepdims=True)
    assert np.allclose(
        [row.topic_share for row in topic_mixes],
        expected_shares.ravel(),
        rtol=1e-9,
        atol=0,
    )
