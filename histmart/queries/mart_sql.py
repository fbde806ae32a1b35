"""DuckDB reference SQL for the queries in ``mart``."""

from histmart.queries import shared_sql as sql
from histmart.queries.dimensions_sql import new_members_sql
from histmart.queries.history_sql import (
    HISTORY_REPAIR_INTERVALS,
    SCD2_BACKFILL,
    SCD2_INITIAL_LOAD,
)
from histmart.queries.mart import ENTITY_TABLES
from histmart.queries.quality import DIMENSION_KEYS
from histmart.queries.shared_sql import FLAGS, LAST_RUN
from histmart.sales import FACT_SCHEMA, LOOKUPS, PING

_CLOSE_TIME = f"{LAST_RUN} - INTERVAL 1 MINUTE"
_RETAINED = f"(valid_to <= {LAST_RUN} - INTERVAL 365 DAY) IS NOT TRUE"
_SUPERSEDED = "entity_id IS NOT NULL AND valid_from < max(valid_from) OVER (PARTITION BY entity_id)"
_STAGED = """EXISTS (
    FROM deleted_stage d WHERE d.row_hash = f.row_hash AND d.valid_from = f.valid_from)"""


def _close_rows_sql(source: str, condition: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(valid_to, CASE WHEN {condition} THEN {_CLOSE_TIME} END) AS valid_to)
    FROM {source} f"""


def _missing_fact_rows(versions: str) -> str:
    return sql.fact_rows(
        f"(FROM {versions} ANTI JOIN fact_versions USING (entity_id, valid_from))"
    )


MART_INITIAL_LOAD = f"""
WITH loaded AS {sql.CURRENT_VERSIONS}, {sql.new_lookups("loaded")}
SELECT f.*, email FROM {sql.fact_rows("loaded", "new_")} f JOIN loaded USING (entity_id)
"""

FACT_BUILD = f"""
WITH opened AS (FROM entity_history WHERE {sql.OPENED_IN_LAST_RUN})
SELECT * FROM {sql.fact_rows("opened")}
"""

FACT_APPEND = f"SELECT * FROM fact_versions UNION ALL SELECT * FROM {_missing_fact_rows(sql.DAILY_DELTA)}"

FACT_CLOSE_SUPERSEDED = _close_rows_sql("fact_versions", _SUPERSEDED)

FACT_CLOSE_DELETED = _close_rows_sql("fact_versions", _STAGED)

FACT_BACKFILL_END_KEY = """
SELECT * REPLACE (
    if(CAST(valid_to AS DATE) = DATE '2026-03-01', 20260301, valid_to_id) AS valid_to_id)
FROM fact_versions
"""

FACT_PURGE_EXPIRED = f"SELECT * FROM fact_versions WHERE {_RETAINED}"

MART_REFRESH = f"""
WITH closed AS ({_close_rows_sql(f"({FACT_APPEND})", f"{_SUPERSEDED} OR {_STAGED}")})
SELECT f.* REPLACE (
        if(CAST(f.valid_to AS DATE) = DATE '2026-03-02', 20260302, valid_to_id) AS valid_to_id),
    CASE WHEN d.entity_id IS NULL THEN c.email ELSE d.email END AS email
FROM (FROM closed WHERE {_RETAINED}) f
LEFT JOIN dim_customer c ON c.entity_id = f.entity_id
LEFT JOIN {sql.DAILY_DELTA} d ON d.entity_id = f.entity_id
"""

MART_CATCH_UP = f"""
WITH whole AS (
    SELECT * REPLACE (coalesce(valid_to, (
        SELECT max(h.valid_to) FROM entity_history h
        WHERE h.entity_id = f.entity_id AND h.valid_from = f.valid_from
            AND h.row_hash = f.row_hash)) AS valid_to)
    FROM fact_versions f
    UNION ALL FROM {_missing_fact_rows(sql.DEDUPLICATED_VERSIONS)})
SELECT * REPLACE ({sql.day_id("valid_to")} AS valid_to_id) FROM whole WHERE {_RETAINED}
"""

MART_REBUILD = f"""
WITH repaired AS ({HISTORY_REPAIR_INTERVALS})
SELECT * FROM {sql.fact_rows("repaired")} WHERE {_RETAINED}
"""

_MISSING_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{table}', '{{"{key}":' || {key} || '}}', 'missing', count(*)
    FROM fact_versions ANTI JOIN {table} USING ({key})
    WHERE {key} IS NOT NULL
    GROUP BY {key}""" for table, key in DIMENSION_KEYS.items()
)

MART_KEY_VIOLATIONS = f"""
SELECT 'fact_versions' AS table_name,
    concat('{{', '"entity_id":' || entity_id || ',', '"valid_from":"',
        strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '"}}') AS key,
    if(entity_id IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM fact_versions
GROUP BY entity_id, valid_from
HAVING entity_id IS NULL OR count(*) > 1
UNION ALL {_MISSING_MEMBERS}
"""

_SURVIVING_IDS = ", ".join(
    f"""(SELECT min(b.{lookup.id_column}) FROM {lookup.table} a, {lookup.table} b
        WHERE a.{lookup.id_column} = f.{lookup.id_column}
            AND {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in lookup.columns)})
        AS {lookup.id_column}""" for lookup in LOOKUPS
)
_IDS = ", ".join(lookup.id_column for lookup in LOOKUPS)

MART_REPAIR_KEYS = f"""
WITH kept AS (
    FROM fact_versions WHERE entity_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY entity_id, valid_from
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in FACT_SCHEMA.names)})),
followed AS (SELECT * REPLACE ({_SURVIVING_IDS}), [{_IDS}] AS stored_ids FROM kept f)
SELECT f.* EXCLUDE (stored_ids), if(c.entity_id IS NULL, h.email, c.email) AS email,
    stored_ids IS DISTINCT FROM [{_IDS}] AS repaired
FROM followed f
LEFT JOIN dim_customer c ON c.entity_id = f.entity_id
LEFT JOIN {sql.latest_versions()} h ON h.entity_id = f.entity_id
"""

WAREHOUSE_ERASE_ENTITIES = """
WITH listed AS (SELECT DISTINCT entity_id FROM deleted_stage WHERE entity_id IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, l.entity_id, count(t.entity_id) AS rows_before,
        0 AS rows_after
    FROM listed l LEFT JOIN {table} t ON t.entity_id = l.entity_id
    GROUP BY l.entity_id
    UNION ALL
    SELECT '{table}', NULL, count(*), count(*) FROM {table} ANTI JOIN listed USING (entity_id)"""
    for table in ENTITY_TABLES
)

FACT_RESOLVE_LATE_KEYS = f"""
WITH extended AS (FROM dim_ping UNION ALL FROM {new_members_sql("entity_history", PING)})
SELECT entity_id, valid_from, row_hash, min(e.ping_id) AS ping_id, ping_result, ping_date
FROM fact_versions f
JOIN entity_history USING (entity_id, valid_from, row_hash)
JOIN extended e USING (ping_result, ping_date)
WHERE f.ping_id IS NULL
GROUP BY ALL
"""

WAREHOUSE_FIRST_LOAD = f"""
WITH loaded AS ({SCD2_INITIAL_LOAD}), {sql.new_lookups("loaded")}
SELECT entity_id, row_hash, email, status, address_id, address_class, phone_id, phone_type,
    route_id, route_category, ping_id, ping_result, ping_date, {FLAGS}, valid_from, valid_from_id,
    CASE WHEN year(valid_from) BETWEEN 2025 AND 2045 THEN dayname(valid_from) END AS weekday_name
FROM {sql.fact_rows("loaded", "new_")}
JOIN (SELECT entity_id, email FROM loaded) USING (entity_id)
LEFT JOIN new_dim_address USING (address_id)
LEFT JOIN new_dim_phone USING (phone_id)
LEFT JOIN new_dim_route USING (route_id)
LEFT JOIN new_dim_ping USING (ping_id)
"""


def warehouse_fact(history_query: str) -> str:
    """Build SQL for a history's fact table with emails, using lookups from the initial load."""
    return f"""
    WITH loaded AS ({SCD2_INITIAL_LOAD}), {sql.new_lookups("loaded")},
    final AS MATERIALIZED ({history_query})
    SELECT f.*, email
    FROM {sql.fact_rows("final", "new_")} f
    JOIN (SELECT entity_id, last(email ORDER BY valid_from) AS email FROM final GROUP BY entity_id)
        USING (entity_id)"""


WAREHOUSE_DAILY_RUNS = warehouse_fact(SCD2_BACKFILL)

STAR_FROM_TABLE = f"""
SELECT o_orderkey, buyer_id, state_id, {sql.day_id("o_orderdate")} AS order_date_id, o_totalprice
FROM orders
LEFT JOIN {sql.with_surrogate_keys("orders", "buyer_id", ["o_custkey"])} USING (o_custkey)
LEFT JOIN {sql.with_surrogate_keys("orders", "state_id", ["o_orderstatus", "o_orderpriority"])}
    USING (o_orderstatus, o_orderpriority)
"""
