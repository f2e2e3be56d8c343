"""The command line lists its jobs and their options without starting Spark."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _help(*args: str) -> str:
    out = subprocess.run(
        [sys.executable, "-m", "postpulse", *args, "--help"],
        cwd=REPO, capture_output=True, text=True, timeout=120, check=True,
    )
    return out.stdout


def test_jobs_are_listed():
    text = _help()
    for job in ("ingest", "ingest-json", "reports", "train", "evaluate", "audit"):
        assert job in text


@pytest.mark.parametrize("job,option", [("ingest", "--partition-by"), ("train", "--idf"), ("reports", "--rules")])
def test_job_options(job, option):
    assert option in _help(job)
