"""Every job and report as a function of a session and a folder, or other source, of tables.

The tables are never changed. A query that stores something does so in a new store under the
session's shared scratch folder, and returns what it reads back from there.

Beside a query stands, as `<QUERY>_SQL`, a plain DuckDB statement of its result wherever SQL can
state it. The statements are never run by the library; the tests compare the queries with them.
"""
