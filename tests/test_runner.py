"""The command-line runner: a job's result stored as Parquet."""

from __future__ import annotations

import os

from diskpulse.__main__ import JOBS, main
from diskpulse.plans import ranking
from tests.compare import same_rows


def test_runner_writes_the_job_result(spark, sf01_dir, tmp_path):
    out = str(tmp_path / "ranking")
    assert main(["failure_ranking_3d", sf01_dir, out]) == 0
    written = spark.read.parquet(out).collect()
    assert not same_rows(written, ranking.failure_ranking_3d(spark, sf01_dir).collect())


def test_runner_rejects_unknown_jobs_and_existing_folders(spark, sf01_dir, tmp_path):
    assert main(["no_such_job", sf01_dir, str(tmp_path / "x")]) == 2
    existing = str(tmp_path / "existing")
    os.makedirs(existing)
    try:
        main(["failed_disks", sf01_dir, existing])
    except Exception as error:
        assert "already exists" in str(error)
    else:
        raise AssertionError("an existing output folder must not be replaced")


def test_every_runner_job_takes_spark_and_a_folder():
    for name, job in JOBS.items():
        assert job.__code__.co_varnames[:2] == ("spark", "base_dir"), name
