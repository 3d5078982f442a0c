"""Tests for the corpus operators CLI. The chat turns are synthetic."""

import pyarrow.parquet as pq
import pytest

from citeloom.llm.cli import JOBS, main
from tests.support import make_arrow_table


def test_chats_job_writes_text_and_loss_mask(tmp_path):
    turns = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    table = make_arrow_table("conv_id LONG, turn INT, role STRING, text STRING", turns)
    pq.write_table(table, tmp_path / "conversations.parquet")
    main(["chats", str(tmp_path), str(tmp_path / "out")])
    (chat,) = pq.read_table(tmp_path / "out").to_pylist()
    assert chat["text"] == "<turn>user\nHi</turn>\n<turn>assistant\nHello</turn>\n"
    assert [
        chat["text"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ] == ["Hello"]


def test_does_not_overwrite_existing_output_directory(tmp_path, capsys):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(SystemExit):
        main(["tokens", str(tmp_path), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    jobs_help = capsys.readouterr().out.partition("jobs:\n")[2]
    assert [line.split()[0] for line in jobs_help.splitlines()] == list(JOBS)
