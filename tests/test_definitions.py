"""Tests that queries match their SQL definitions, and that queries without one handle empty tables."""

from reelmill.plans.catalog import QUERIES
from reelmill.plans.definitions import load_sql_definitions
from tests.comparison import assert_same_table
from tests.outcomes import parametrize_outcomes

STATEMENTS = load_sql_definitions()


def test_every_sql_definition_has_a_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)


@parametrize_outcomes(*STATEMENTS, tables=["realistic", "odd", "empty"])
def test_result_matches_sql_definition(outcome, exact, query):
    assert_same_table(outcome.table, exact.table(STATEMENTS[query]))


@parametrize_outcomes(
    *(name for name in QUERIES if name not in STATEMENTS), tables=["empty"]
)
def test_queries_without_sql_definition_handle_empty_tables(outcome, query):
    assert outcome.table.num_rows == {
        "als_train_evaluate": 1,
        "als_parameter_search": 6,
    }.get(query, 0)
