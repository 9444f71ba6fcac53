"""Every job that has reference SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from compare import compare, duck
from tasador.plans import analysis_jobs, cleaning_jobs
from tasador.plans.reference_sql import REFERENCE_SQL

# The smallest scale and the copy of the tables with nulls, repeats and odd values.
FOLDERS = ["sf0.001", "odd"]


def _job(name):
    return getattr(cleaning_jobs, name, None) or getattr(analysis_jobs, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = [tuple(r) for r in _job(name)(spark, path).collect()]
    want = duck(path).sql(REFERENCE_SQL[name]).fetchall()
    msg = compare(got, want, rel=1e-7, abs_tol=1e-9)
    assert msg is None, f"{name} on {folder}: {msg}"


@pytest.mark.parametrize("name", ["raw_to_clean", "box_stats", "cleaning_audit"])
def test_schema_matches_reference_sql(spark, data_root, name):
    path = os.path.join(data_root, "sf0.001")
    df = _job(name)(spark, path)
    cols = [d[0] for d in duck(path).sql(REFERENCE_SQL[name]).description]
    assert df.columns == cols
