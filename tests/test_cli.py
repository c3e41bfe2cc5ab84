"""The command-line entry lists every job and rejects unknown ones."""

import pytest

from dugout.__main__ import available_jobs, main


def test_every_reading_and_writing_job_is_available():
    names = set(available_jobs())
    assert {"full_model_build", "team_season_report", "parse_person_feed", "stream_load_audit"} <= names
    assert not {"raw_table", "feed_tables", "graph"} & names


def test_unknown_job_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
    assert "invalid choice" in capsys.readouterr().err
