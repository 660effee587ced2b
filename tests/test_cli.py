"""The command-line runner lists every job with a description."""

from __future__ import annotations

from fieldledger import jobs
from fieldledger.__main__ import job_names, main


def test_every_job_is_listed_with_a_description(capsys):
    names = job_names()
    assert "community_summary" in names and "validation_issues" in names
    assert all(getattr(jobs, n).__doc__ for n in names)
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(n in out for n in names)
