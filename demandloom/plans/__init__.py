"""Named queries, each a function of a session and a snapshot folder that returns a DataFrame.

Beside each module lies one ending in ``_sql`` that states the same results as plain DuckDB SQL. That
SQL follows the business rules step by step with no regard for speed; the tests compare the two.
"""
