"""Tests for running corpus jobs by name from the CLI."""

import pytest

from tablerefinery.llm.__main__ import main
from tablerefinery.llm.jobs import JOBS, secret_findings
from tests.support.compare import assert_same_rows


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(["secret_findings", "--tables", sample_dir, "--output", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), secret_findings(spark, sample_dir)
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= {
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    }
