"""Tests for how jobs handle empty input tables."""

import pytest

from lowtide.catalog import discover_jobs
from lowtide.operators.constraints import ConstraintError
from tests.builders import write_landing_tables

JOBS = discover_jobs()
JOBS_REQUIRING_INDEX_MEMBERS = {"daily_refresh", "index_flag_refresh"}


@pytest.fixture(scope="module")
def nothing(tmp_path_factory) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_INDEX_MEMBERS))
def test_missing_index_pages_raise_constraint_error(spark, nothing, name):
    with pytest.raises(ConstraintError, match="No page lists"):
        JOBS[name](spark, nothing)
