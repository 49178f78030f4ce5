"""Tests that each analysis with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curvecast.plans.catalog import ANALYSES
from curvecast.plans.sql import has_sql_file, build_statement
from tests.compare import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module", autouse=True)
def computed_side_by_side(request, run, sample_dir, quirky_dir):
    """Precompute the selected analyses concurrently, since query planning dominates runtime on small tables."""
    data_dirs = {"sample_dir": sample_dir, "quirky_dir": quirky_dir}
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.module is request.module:
                pool.submit(
                    run,
                    item.callspec.params["name"],
                    data_dirs[item.callspec.params["data_dir"]],
                )


@pytest.mark.parametrize("name", [name for name in ANALYSES if has_sql_file(name)])
def test_matches_sql(run, data_dir, name):
    expected = run_duckdb_query(data_dir, build_statement(name))
    assert expected
    assert_same_rows(run(name, data_dir), expected)
