"""DuckDB reference SQL for the queries in ``exchange``."""

from histmart.queries import shared_sql as sql
from histmart.queries.steps_sql import FIND_SUPERSEDED
from histmart.queries.tables import SCHEMAS
from histmart.sales import LOOKUPS

HISTORY_DATABASE_ROUND_TRIP = f"SELECT * FROM {sql.OPEN_VERSIONS}"

MART_DATABASE_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
    FROM {table}"""
    for table in (
        "fact_versions",
        "dim_customer",
        *(lookup.table for lookup in LOOKUPS),
    )
    for name in SCHEMAS[table].fieldNames()
)

WAREHOUSE_DATABASE_SYNC = f"""
WITH versions AS MATERIALIZED (FROM {sql.after_all_runs(sql.EMPTY_HISTORY, purge=False)}),
events AS (
    SELECT valid_from AS run_ts, 'insert' AS action, * REPLACE (NULL AS valid_to) FROM versions
    UNION ALL SELECT valid_to + INTERVAL 1 MINUTE, 'update', * FROM versions
    UNION ALL SELECT (
        SELECT min(run_ts) FROM {sql.RUNS} WHERE run_ts - INTERVAL 365 DAY >= valid_to), 'delete', *
    FROM versions)
SELECT run_ts, 'history' AS table_name, action, entity_id, valid_from, valid_to, row_hash, email,
    NULL AS valid_to_id
FROM events WHERE run_ts IS NOT NULL
UNION ALL
SELECT run_ts, 'fact', action, entity_id, valid_from, valid_to, row_hash, NULL,
    {sql.day_id("valid_to")}
FROM events WHERE run_ts IS NOT NULL
UNION ALL
SELECT valid_from, 'customer', if(row_number() OVER w = 1, 'insert', 'update'), entity_id,
    NULL, NULL, NULL, email, NULL
FROM versions
WINDOW w AS (PARTITION BY entity_id ORDER BY valid_from)
QUALIFY row_number() OVER w = 1 OR lag(email) OVER w IS DISTINCT FROM email
"""

SCAN_JDBC = "SELECT * FROM dim_customer WHERE email IS NOT NULL"

_MEMBERS = " UNION ALL BY NAME ".join(
    f"""SELECT '{lookup.name}' AS dimension, {lookup.id_column} AS member_id,
        {", ".join(lookup.columns)}, count(row_hash) AS fact_rows
    FROM {lookup.table} LEFT JOIN fact_versions USING ({lookup.id_column})
    GROUP BY ALL""" for lookup in LOOKUPS
)

SCAN_DIMENSIONS = f"SELECT * EXCLUDE (fact_rows), fact_rows FROM ({_MEMBERS})"

SINK_APPEND = "SELECT * FROM entity_history WHERE valid_to IS NOT NULL"

SINK_REPLACE = f"SELECT entity_id, email FROM {sql.CURRENT_VERSIONS}"

SINK_TRUNCATE_LOAD = f"""
SELECT entity_id, valid_from, row_hash FROM ({FIND_SUPERSEDED}) WHERE valid_to IS NULL
"""
