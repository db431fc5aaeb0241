"""Check that jobs have reference SQL statements, which define the exact rows each job must return."""

import inspect

import pytest

from helprank.cli import get_commands
from helprank.plans import sql

JOBS = [
    job
    for job in get_commands().values()
    if (sql.FOLDER / f"{job.__name__}.sql").exists()
]


def test_most_jobs_have_reference_sql():
    assert len(JOBS) >= 50
