"""Test each exact query against its reference SQL on the smallest dataset plus edge-case rows."""

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_rows import write_tables
from tests.support import run_queries, get_standard_queries

QUERIES_WITH_SQL = {
    query: statement for query, statement in get_standard_queries().items() if statement
}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    return write_tables(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("tables"), usual=True, odd=True
    )


@pytest.fixture(scope="module")
def answer(request, spark, data_dir):
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    return run_queries(spark, data_dir, selected_queries)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, answer, data_dir):
    expected = connect_duckdb(data_dir).sql(QUERIES_WITH_SQL[query]).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(answer(query), expected)
