"""Tests for frame item validation and the topic record format. All frames and malformed inputs are synthetic."""

import json
import random
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from chatweir.functions.senders import ANONYMOUS_NICKNAME
from chatweir.functions.transcript import format_log_line
from chatweir.operators import frames
from chatweir.operators.documents import with_parsed_json
from chatweir.operators.records import CONTENT, decode_records, encode_records
from chatweir.operators.sketches import estimate_lag_quantiles
from chatweir.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    get_query_plan,
    collect_rows,
    make_df,
)

KIM_PROFILE = '{"nickname": "kim"}'

# Each case: the item, its (nickname, msg) if valid or else its rejection reason, and whether it passes strict validation.
ITEM_CASES = [
    (
        {"uid": "u", "profile": KIM_PROFILE, "msg": "안녕", "msgTime": 1999},
        ("kim", "안녕"),
        True,
    ),
    (
        {"uid": "anonymous", "profile": None, "msg": "gg", "msgTime": 1},
        (ANONYMOUS_NICKNAME, "gg"),
        True,
    ),
    ({"uid": "anonymous", "msgTime": 1}, (ANONYMOUS_NICKNAME, ""), False),
    ({"uid": "u", "profile": KIM_PROFILE, "msgTime": 1}, "no_msg", False),
    (
        {"uid": "u", "profile": KIM_PROFILE, "msg": None, "msgTime": 1},
        ("kim", None),
        True,
    ),
    ({"uid": "u", "msg": "a", "msgTime": 1}, (None, "a"), False),
    ({"uid": "u", "profile": "{}", "msg": "a", "msgTime": 1}, (None, "a"), False),
    (
        {"uid": None, "profile": '{"nickname": null}', "msg": "a", "msgTime": 1},
        (None, "a"),
        True,
    ),
    ({"uid": "u", "profile": None, "msg": "a", "msgTime": 1}, "bad_profile", False),
    (
        {"uid": "u", "profile": KIM_PROFILE[:-1], "msg": "a", "msgTime": 1},
        "bad_profile",
        False,
    ),
    ({"uid": "u", "profile": "[1]", "msgTime": 1}, "bad_profile", False),
    ({"profile": KIM_PROFILE, "msg": "a", "msgTime": 1}, ("kim", "a"), False),
    ({"uid": "u", "profile": KIM_PROFILE, "msg": "a"}, ("kim", "a"), False),
    (
        {"uid": "u", "profile": KIM_PROFILE, "msg": "a", "msgTime": 2**62},
        ("kim", "a"),
        True,
    ),
    ('{"uid": "anonymous"}', "not_object", False),
    (None, "not_object", False),
]


def make_frames_df(spark, *texts):
    return make_df(
        spark, "chat_frames", [(n, "c", 0, NOON, text) for n, text in enumerate(texts)]
    )


@pytest.fixture
def one_frame(spark):
    return make_frames_df(
        spark, json.dumps({"cmd": 93101, "bdy": [item for item, _, _ in ITEM_CASES]})
    )


def test_items_are_validated_independently(one_frame):
    outcomes = [
        (position, outcome) for position, (_, outcome, _) in enumerate(ITEM_CASES)
    ]
    expected_valid = [
        (position, *outcome)
        for position, outcome in outcomes
        if isinstance(outcome, tuple)
    ]
    expected_rejected = [
        (position, outcome)
        for position, outcome in outcomes
        if isinstance(outcome, str)
    ]
    assert_same_rows(
        frames.extract_valid_items(one_frame).select("item_pos", "nickname", "msg"),
        expected_valid,
    )
    assert_same_rows(
        frames.extract_rejected_records(one_frame).select("item_pos", "reason"),
        expected_rejected,
    )


def test_strict_validation_does_not_apply_defaults(one_frame):
    expected = [
        (position,)
        for position, (_, _, passes_strict) in enumerate(ITEM_CASES)
        if passes_strict
    ]
    assert_same_rows(
        frames.extract_complete_items(one_frame).select("item_pos"), expected
    )


def test_lag_is_exact_under_extreme_clock_skew(spark):
    items = [{"msg": "a", "msgTime": millis} for millis in (-(2**62), 2**62, None)]
    lag_stats = estimate_lag_quantiles(
        frames.extract_valid_items(
            make_frames_df(spark, json.dumps({"cmd": 93101, "bdy": items}))
        )
    ).first()
    assert (lag_stats.message_count, lag_stats.max_lag_ms) == (
        2,
        int(NOON.timestamp()) * 1000 + 2**62,
    )


def test_frames_without_chat_yield_no_items(spark):
    texts = [
        "{bad",
        None,
        '{"cmd": 0}',
        '{"cmd": 93101}',
        '{"cmd": 93101, "bdy": []}',
        '{"cmd": 1, "bdy": [{}]}',
    ]
    assert frames.explode_frame_items(
        frames.parse_frames(make_frames_df(spark, *texts))
    ).isEmpty()


def test_log_lines_truncate_timestamps_and_render_nulls_as_none(spark, one_frame):
    names_df = make_df(spark, "channel_id string, channel_name string", [("c", "lofi")])
    lines = dict(
        frames.frames_to_chat(one_frame, names_df)
        .select("item_pos", format_log_line())
        .collect()
    )
    assert lines[0] == "[lofi][1970-01-01 00:00:01][채팅] kim : 안녕"
    assert lines[4].endswith("kim : None")
    assert lines[12] == "[lofi][1970-01-01 00:00:00][채팅] kim : a"


def test_frame_and_profile_are_parsed_once_regardless_of_filters(one_frame):
    plan = get_query_plan(
        frames.extract_valid_items(one_frame).filter(
            "msg = 'gg' AND chat_type = '채팅'"
        )
    )
    assert re.findall(r"parseJson\(concat\(\[, (\w+)", plan) == ["frame", "_item"]


def test_parsing_matches_strict_parser_on_malformed_json(spark):
    def parse_with_stdlib(text):
        try:
            document = json.loads(text)
        except ValueError:
            return None
        return {"a": document.get("a")} if isinstance(document, dict) else None

    valid_json = '{"b": [1, {"c": null}], "a": "x\\n\\u00e9y", "d": true}'
    rng = random.Random(3)
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[start:] for start in range(len(valid_json))
    ]
    texts += [
        valid_json + suffix
        for suffix in (",null]", ',"a"]', ",1] junk", "]", ",[1", f",{valid_json}")
    ]
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:position]
            + rng.choice(["", *"{}[],:\"'\\\n0x "])
            + valid_json[position + rng.randrange(2) :]
        )
    parsed_df = with_parsed_json(
        make_df(spark, "text string", zip(texts)),
        "parsed",
        col("text"),
        "struct<a: string>",
    )
    assert_same_rows(parsed_df, [(text, parse_with_stdlib(text)) for text in texts])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.none() | st.text()] * 4), min_size=10, max_size=40))
def test_encode_decode_round_trip(spark, contents):
    messages_df = make_df(
        spark, ", ".join(f"{name} string" for name in CONTENT), contents
    )
    encoded_df = encode_records(
        messages_df, lit(0), lit(0), lit(NOON), {"origin": lit("test")}
    )
    assert_same_rows(decode_records(encoded_df).select(CONTENT), contents)


def test_timestamps_round_half_up_and_ids_are_unique_per_partition_and_offset(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    rows = [
        (2**63 - 1, 0, after_noon(0.499), b"{}"),
        (0, 1, after_noon(0.5), None),
        (1, 2**63 - 1, before_epoch, b"\xff"),
    ]
    assert collect_rows(
        decode_records(make_df(spark, "chat_topic", rows)).select(
            "id", "ts", "readable"
        )
    ) == [
        (2**63 - 1, after_noon(0), True),
        (10**19, after_noon(1), False),
        ((2**63 - 1) * 10**19 + 1, datetime(1970, 1, 1, tzinfo=UTC), False),
    ]


def test_records_round_trip_through_kafka_schema(spark):
    messages_df = make_df(
        spark, "chat_messages", [(7, "lofi", NOON, None, "kim", "안녕")]
    )
    kafka_df = to_kafka(
        encode_records(messages_df, lit(0), col("id"), col("ts"), {"id": col("id")})
    )
    assert kafka_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    broker_metadata = {"partition": lit(2), "offset": lit(40), "timestamp": lit(NOON)}
    received = from_kafka(
        kafka_df.withColumns(
            broker_metadata | {"headers": concat("headers", "headers")}
        )
    ).first()
    assert (received.topic_partition, received.topic_offset, received.headers) == (
        2,
        40,
        {"id": "7"},
    )
    assert (
        received.payload.decode()
        == '{"channelName":"lofi","chat_type":null,"nickname":"kim","msg":"안녕"}'
    )


def test_open_topic_resolves_locations():
    assert open_topic("kafka://a:9092,b:9092/chat", "data") == KafkaTopic(
        "a:9092,b:9092", "chat"
    )
    assert (
        KafkaTopic("a:9092", "chat").stream_options("latest", 5)["startingOffsets"]
        == "latest"
    )
    assert open_topic(None, "data/") == FolderTopic("data/chat_topic.parquet")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092", "data")
