"""Each query that plain SQL can state, against DuckDB over the same tables."""

import os

import pytest

from salesflow import jobs
from salesflow.reference_sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "../odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.normpath(os.path.join(data_root, "sf0.001", scale)) if scale.startswith("..") else \
        os.path.join(data_root, scale)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, SQL[name])
