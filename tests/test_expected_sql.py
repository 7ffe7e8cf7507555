"""Every job with expected-result SQL returns the same bag of rows as DuckDB over the raw tables."""

import os

import pytest

from reelrank.plans import jobs
from reelrank.plans.expected import expected_sql

from helpers import duck_for, sf_dir
from helpers import bag

SQL = expected_sql()
LIBRARY_JOBS = sorted(n for n in SQL if hasattr(jobs, n))
FOLDERS = ["sf0.001"] + (["odd"] if os.path.isdir(sf_dir("odd")) else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_expected_sql(spark, name, folder):
    path = sf_dir(folder)
    got = getattr(jobs, name)(spark, path).collect()
    want = duck_for(path).sql(SQL[name]).fetchall()
    assert bag(got) == bag(want)
