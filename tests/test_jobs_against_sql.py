import re

import pytest

from lakekit.jobs.catalog import discover_jobs
from lakekit.jobs.expected import load_expected_sql
from tests.support import assert_matches_sql, get_query_plan

EXPECTED_SQL = load_expected_sql()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_output_matches_reference_sql(spark, awkward_dir, name):
    result_df = discover_jobs()[name](spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
    assert_matches_sql(result_df, awkward_dir, EXPECTED_SQL[name])
