"""Every named query with reference SQL matches the DuckDB result."""

import pytest

from tests.comparing import assert_matches_sql
from tillbook.plans import named_queries

QUERIES_WITH_SQL = {name: query for name, query in named_queries().items() if query.sql}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, small_dir),
        small_dir,
        QUERIES_WITH_SQL[name].sql,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_in_non_utc_time_zone(
    spark, configure, odd_dir, name
):
    configure("spark.sql.session.timeZone", "Pacific/Chatham")
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, odd_dir), odd_dir, QUERIES_WITH_SQL[name].sql
    )


def test_every_query_has_docstring():
    assert all(query.run.__doc__ for query in named_queries().values())
