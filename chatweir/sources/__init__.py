"""Readers and writers: landed tables, topics, databases, channel lists and stored tables."""
