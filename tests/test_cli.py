"""Tests for the command-line interface."""

import inspect

import pytest

from fleetwatt.cli import build_parser, main
from fleetwatt.jobs import JOBS
from tests.inputs import make_bus, day
from tests.support import assert_rows


def test_parser_accepts_required_arguments_for_every_job():
    parser = build_parser()
    for job in (job for domain_jobs in JOBS.values() for job in domain_jobs):
        parameters = inspect.signature(job).parameters.values()
        required = {
            p.name
            for p in parameters
            if p.default is p.empty or p.name == "warehouse_dir"
        } - {"spark"}
        assert (
            parser.parse_args(
                [job.__name__, *(f"--{name.replace('_', '-')}=x" for name in required)]
            ).job
            is job
        )


def test_job_runs_with_typed_options(source, warehouse, capsys):
    source.add(
        "assets",
        [make_bus("AAA111", plans=[{"readingatnextwo": 400.0, "average": 200.0}])],
    )
    dir_args = ["--source-dir", source.dir, "--warehouse-dir", warehouse.root]
    assert main(["maintenance_forecast", *dir_args, "--as-of", "2025-01-01"]) == 0
    assert "2025-01-03" in capsys.readouterr().out
    assert_rows(
        warehouse.read("maintenance_forecast").select("due_on"), [(day("2025-01-03"),)]
    )
    assert main(["maintenance_daily_run", *dir_args]) == 1
    with pytest.raises(SystemExit):
        main(["maintenance_forecast", *dir_args, "--as-of", "soon"])
