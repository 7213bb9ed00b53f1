"""Tests that every exact query matches the rows, columns and types of its SQL definition."""

import pyarrow as pa
import pytest

from shoptrail.plans import sql
from shoptrail.plans.catalog import QUERIES
from tests.support import assert_rows_equal, run_sql_definition

SQL_QUERY_NAMES = [name for name in sql.list_statement_names() if name in QUERIES]
ORDERED_QUERIES = ["raw_monitoring", "top_purchase_pages"]

# One query for each hot-key slicing or salting strategy.
SPLITTING_QUERIES = [
    "abandoned_carts",
    "clean_events",
    "conversion_funnel",
    "converted_session_events",
    "funnel_steps",
    "order_attribution",
    "order_baskets",
    "page_engagement",
    "sales_by_local_hour",
    "session_positions",
    "top_paths_to_confirmation",
    "unpaid_purchases",
]


def get_column_types(table):
    def normalize_type(data_type):
        return [data_type.value_type] if pa.types.is_list(data_type) else data_type

    return [(field.name, normalize_type(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql_definition(data_dir, name)
    assert get_column_types(actual) == get_column_types(expected)
    assert expected.num_rows > 0
    assert_rows_equal(actual, expected)
    if name in ORDERED_QUERIES:
        assert actual.to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_query_matches_sql_on_messy_data_with_hot_keys(
    spark, messy_data_dir, tiny_hot_keys, name
):
    expected = run_sql_definition(messy_data_dir, name)
    assert expected.num_rows > 0
    assert_rows_equal(QUERIES[name](spark, messy_data_dir), expected)
