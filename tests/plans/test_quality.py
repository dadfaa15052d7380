from tabulith.plans.quality import queries, sql
from tests.comparing import assert_matches_sql, parametrize_sql_cases


@parametrize_sql_cases(
    {
        queries.column_profile: sql.COLUMN_PROFILE,
        queries.category_frequencies: sql.CATEGORY_FREQUENCIES,
        queries.constraint_violations: sql.CONSTRAINT_VIOLATIONS,
    }
)
def test_query_matches_reference_sql(spark, rough_data, empty_data, query, expected):
    for data_dir in (rough_data, empty_data):
        assert_matches_sql(query(spark, data_dir), expected, data_dir)
