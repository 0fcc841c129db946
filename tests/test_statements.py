"""Check that jobs with a SQL equivalent return the same results as that SQL in DuckDB."""

import re

import pytest

from stubmill.jobs import JOBS
from stubmill.sqltext import statement, list_statement_names
from tests.support import assert_matches_sql, data_dir

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
MODELS_WITH_SQL = [
    name
    for name in JOBS_WITH_SQL
    if JOBS[name].__module__.startswith("stubmill.models")
]


@pytest.mark.parametrize("name", MODELS_WITH_SQL)
def test_models_match_sql_on_sample_data_without_broadcast_joins(
    spark, as_if_large, name
):
    source_dir = data_dir("sf0.001")
    assert_matches_sql(JOBS[name](spark, source_dir), statement(name), source_dir)
