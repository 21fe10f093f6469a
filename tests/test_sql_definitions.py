"""Test each query against its SQL definition on sample, edge-case and empty datasets."""

import pytest

from tests.ahead import CLUSTER_SETTINGS, checked_ahead, create_isolated_session
from tests.compare import assert_matches_sql
from tillbook.queries.catalog import discover_queries
from tillbook.queries.definitions import load_sql_definition

QUERIES = discover_queries()
DEFINITIONS = {
    name: text
    for name, query in QUERIES.items()
    if (text := load_sql_definition(query))
}
CASES = [(tables, name) for tables in ("sample", "awkward") for name in DEFINITIONS]
CASES += [("empty", name) for name in QUERIES]


@pytest.fixture(scope="module")
def compare(spark, request, sample_data, awkward_data, empty_data):
    data_dirs = {"awkward": awkward_data, "empty": empty_data}

    def check_query(tables, name):
        data_dir = data_dirs.get(tables) or sample_data("sf0.001")
        session = create_isolated_session(
            spark, CLUSTER_SETTINGS if tables == "awkward" else {}
        )
        result_df = QUERIES[name](session, data_dir)
        if name in DEFINITIONS:
            assert_matches_sql(result_df, DEFINITIONS[name], data_dir)
        else:
            assert result_df.isEmpty()

    with checked_ahead(
        spark, request, test_a_query_matches_its_sql, check_query
    ) as get_outcome:
        yield get_outcome


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_a_query_matches_its_sql(compare, tables, name):
    compare(tables=tables, name=name)
