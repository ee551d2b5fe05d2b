"""Check that each job with a SQL definition matches its SQL result on sample data combined with edge cases."""

import shutil

import pytest

from lowtide.catalog import discover_jobs
from lowtide.definitions import build_definition_sql, has_definition
from tests.awkward import build_edge_case_tables
from tests.builders import LANDED_TABLES, write_landing_tables
from tests.comparison import assert_same_table, run_sql

JOBS_WITH_SQL_DEFINITION = {
    name: job for name, job in discover_jobs().items() if has_definition(name)
}


@pytest.fixture(scope="module")
def market(samples, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("market")
    write_landing_tables(landing_dir, **build_edge_case_tables())
    for table in LANDED_TABLES:
        file_name = f"{table.name}.parquet"
        shutil.copyfile(
            samples / "sf0.001" / file_name, landing_dir / file_name / "sample.parquet"
        )
    return str(landing_dir)


@pytest.fixture(scope="module")
def results(spark, market, side_by_side):
    return side_by_side(
        test_job_matches_its_definition,
        lambda name: JOBS_WITH_SQL_DEFINITION[name](spark, market).toArrow(),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_its_definition(results, market, name):
    assert_same_table(
        results[name].result(), run_sql(build_definition_sql(name), market)
    )
