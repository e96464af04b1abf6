"""Tests for the CLI and job working directories. Chat data is synthetic."""

from datetime import date
from types import SimpleNamespace

import pytest

from chatweir import cli
from chatweir.session import resolve_output_folder, get_shared_folder
from tests.support import NOON, append_landed_file


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    append_landed_file(
        tmp_path, "chat_messages", [(1, "lofi", NOON, "채팅", "kim", "gg")]
    )
    return str(tmp_path)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_result_is_printed(data_dir, capsys):
    cli.main(
        [
            "recent_counts",
            data_dir,
            "--channel",
            "lofi",
            "--as-of",
            "2025-03-30T21:07:00+09:00",
        ]
    )
    assert "03-30 21:00|            1" in capsys.readouterr().out


def test_result_is_saved(spark, data_dir):
    cli.main(
        [
            "message_search",
            data_dir,
            "--channel",
            "lofi",
            "--keyword",
            "G_",
            "--save",
            f"{data_dir}/found",
        ]
    )
    assert (
        spark.read.parquet(f"{data_dir}/found").first().local_time
        == "2025-03-30 21:00:00"
    )


def test_invalid_input_exits_with_error_message(data_dir):
    with pytest.raises(SystemExit, match="must not be empty"):
        cli.main(["recent_counts", data_dir, "--channel", ""])
    with pytest.raises(SystemExit, match="Path does not exist"):
        cli.main(["load_by_hour", f"{data_dir}/nowhere"])


def test_default_output_folder_is_unique_and_under_shared_folder(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and first.startswith(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
