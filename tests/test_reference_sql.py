"""Every report with reference SQL equals that SQL run in DuckDB over the same tables."""

import os

import pytest

from carlake.operators.reference import reference_names, reference_sql
from carlake.plans import jobs
from tests.compare import assert_same_rows

NAMES = reference_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, data_dir, reference_sql(name))


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
