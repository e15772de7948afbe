"""The command-line runner resolves jobs and writes their result."""

import os

import pytest

from shirase.__main__ import main, resolve
from shirase.plans import issues


def test_resolve_names_jobs():
    assert resolve("issues.age_summary") is issues.age_summary
    with pytest.raises(SystemExit):
        resolve("issues.no_such_job")


def test_main_writes_parquet(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "age")
    main(["issues.age_summary", "--base", os.path.join(data_root, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == issues.age_summary(spark, os.path.join(data_root, "sf0.001")).count()
