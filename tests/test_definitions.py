"""Every job that has a SQL definition returns what that definition says, on usual, odd and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duecast.jobs.catalogue import JOBS
from duecast.jobs.definitions import list_statement_names, sql_definition
from tests.support import assert_same_rows, run_reference_query

DEFINED_JOBS = [name for name in JOBS if name in list_statement_names()]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def runs(request, spark):
    """Each selected job's actual and defined result. Jobs run side by side, as they mostly wait."""
    data_dir = request.getfixturevalue(request.param)
    selected = {item.name for item in request.session.items}

    def run(name):
        return JOBS[name](spark, data_dir).toArrow(), run_reference_query(
            data_dir, name
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run, name)
            for name in DEFINED_JOBS
            if f"{test_job_matches_its_definition.__name__}[{request.param}-{name}]"
            in selected
        }


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_its_definition(runs, name):
    assert_same_rows(*runs[name].result())


def test_every_building_block_is_used_by_a_job():
    statements = "\n".join(map(sql_definition, DEFINED_JOBS))
    assert [
        name
        for name in list_statement_names()
        if f"{name} AS MATERIALIZED" not in statements
    ] == []
