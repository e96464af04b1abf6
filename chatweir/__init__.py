"""Collection, storage and analysis of live-stream chat on Apache Spark."""

__version__ = "0.1.0"
