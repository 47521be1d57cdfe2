"""The job registry and the command line."""

import inspect

from tally.__main__ import main
from tally.plans import JOBS


def test_every_job_takes_spark_and_tables_dir():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
        assert job.__doc__, name


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "build_daily" in capsys.readouterr().out
