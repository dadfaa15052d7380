"""DuckDB SQL equivalents of the shopper queries."""

COPIED_SHOPPERS = "SELECT * REPLACE (CASE WHEN isfinite(c_acctbal) THEN c_acctbal END AS c_acctbal) FROM customer"

SHOPPERS_WITH_DICTIONARY = """
SELECT c_custkey, c_name,
    (SELECT coalesce(string_agg(n_nationkey || ':' || n_name || ',', '' ORDER BY n_nationkey), '') FROM nation) AS dict
FROM customer"""
