"""Test that each query with a plain SQL equivalent returns the same rows as that SQL."""

import pytest

from cellwave.plain_sql import get_query_sql
from cellwave.registry import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.session import assert_scalable

parametrize_sql_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_query_sql(name)]
)
pytestmark = pytest.mark.usefixtures("stored_plans")


def check_against_sql(spark, data_dir):
    def check(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_scalable(result_df)
        assert_matches_sql(result_df, name, data_dir)

    return check


@parametrize_sql_queries
def test_query_matches_sql_on_sample_data(spark, sample_dir, check_query):
    check_query(check_against_sql(spark, sample_dir))


@parametrize_sql_queries
def test_query_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, check_query
):
    check_query(check_against_sql(spark, awkward_dir))
