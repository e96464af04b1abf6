"""Synthetic edge-case test data covering ties, boundary values, nulls and malformed JSON.

Values are sampled from short lists, so that rows often share a name, text or timestamp.
"""

import json
import random

from chatweir.functions.senders import ANONYMOUS_NICKNAME, CHAT, DONATION
from tests.support import after_noon

ABSENT = object()

CHANNEL_IDS = [f"id{number}" for number in range(8)]
NICKNAMES = [
    "quillo_fen",
    "QUILLO_FEN",
    "quilloXfen",
    "kim",
    "kím",
    "",
    " ",
    ANONYMOUS_NICKNAME,
    None,
]
TEXTS = [
    *[
        "gg",
        "gg",
        "gg",
        "GG gg",
        "nice shot",
        "NICE😀SHOT",
        "nice\nshot",
        "a_b",
        "aXb",
        "100%",
        "100% sure",
    ],
    *[
        "@kim hi",
        "@kim",
        "@quillo_fen\tyo",
        "@ kim",
        'c:\\z "q"',
        "a\u00a0b\u2028c\x0bd",
        "",
        " \t\r\n",
        None,
    ],
]
TYPES = [CHAT, CHAT, DONATION, "notice", None]
KEYWORDS = [
    *NICKNAMES,
    "gg",
    "G",
    "%",
    "_",
    "___",
    "a_b",
    "a\\_b",
    "0\\%",
    "100\\",
    "n%e_s",
    "\\g",
    "c:\\\\",
    ".*",
]
FOLLOWERS = [0, 4_999, 5_000, 5_000, 7_000, 7_000, 12_000, 90_000, None]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '"{}"',
    "{'a': 1}",
    '{"a": 1} x',
    "{}{}",
    "{},{}",
    "{}",
]
