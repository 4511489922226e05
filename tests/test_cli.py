"""The command-line entry runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from sightline.__main__ import find_job, main
from sightline.plans import reports
from tests.conftest import data_root


def test_cli_writes_a_job_result(spark, scratch_dir):
    root = data_root("sf0.01")
    out = f"{scratch_dir}/class_report"
    main(["class_report", root, "--out", out])
    assert sorted(spark.read.parquet(out).collect()) == sorted(reports.class_report(spark, root).collect())
    main(["top_classes_per_source", root, "k=1", "--out", f"{scratch_dir}/top1"])
    assert spark.read.parquet(f"{scratch_dir}/top1").agg({"rank": "max"}).first()[0] == 1


def test_cli_refuses_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
