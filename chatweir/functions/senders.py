"""Predicates on message sender and message type."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Stored values of the two message types, and the nickname shared by all anonymous senders.
CHAT = "채팅"
DONATION = "후원"
ANONYMOUS_NICKNAME = "익명의 후원자"


def is_donation() -> Column:
    """Return true where ``chat_type`` is a donation."""
    return col("chat_type") == DONATION


def is_chatter() -> Column:
    """Return true where ``nickname`` identifies a single user, i.e. is neither null nor anonymous."""
    return col("nickname") != ANONYMOUS_NICKNAME
