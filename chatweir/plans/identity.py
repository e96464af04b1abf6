"""Identity resolution jobs that map chat keyed by channel name to channel IDs."""

from pyspark.sql import DataFrame, SparkSession

from chatweir.operators import names
from chatweir.plans import catalog
from chatweir.session import resolve_output_folder
from chatweir.sources.chat_table import read_chat
from chatweir.sources.landed import read_table
from chatweir.sources.outputs import write_dataset


def channel_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each channel's name history with validity periods."""
    history = names.build_name_history(read_table(spark, data_dir, "channel_lookups"))
    return write_dataset(
        history, resolve_output_folder(spark, output_dir), "name_history"
    )


def chat_channel_id_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the chat, backfilling ``channel_id`` where the name resolves to exactly one channel."""
    periods = names.build_name_periods(read_table(spark, data_dir, "channel_lookups"))
    chat_with_ids = names.with_channel_ids(read_chat(spark, data_dir), periods)
    output = write_dataset(
        chat_with_ids, resolve_output_folder(spark, output_dir), "chat_with_channel_ids"
    )
    return output.select("id", "channel_name", "ts", "channel_id", "candidate_count")


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels transitively linked by shared or reused names, as their chat may be misattributed."""
    identity_cols = ["channel_id", "channel_name"]
    catalog_names = read_table(spark, data_dir, "channel_catalog").select(identity_cols)
    listing_names = catalog.live_listing_history(spark, data_dir).select(identity_cols)
    lookup_names = names.extract_channel_names(
        read_table(spark, data_dir, "channel_lookups")
    ).select(identity_cols)
    return names.find_identity_groups(
        catalog_names.union(listing_names).union(lookup_names)
    )
