"""Every ready-to-run job equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from storeledger import jobs
from storeledger.compare import differences
from storeledger.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small, name):
    result = getattr(jobs, name)(spark, small)
    assert differences(result, SQL[name], small) == []


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, name) for name in SQL)
