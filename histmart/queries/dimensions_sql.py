"""DuckDB reference SQL for the queries in ``dimensions``."""

from histmart.queries import shared_sql as sql
from histmart.sales import ADDRESS, LOOKUPS, PHONE, PING, ROUTE
from histmart.spec import Lookup


def new_members_sql(source: str, lookup: Lookup) -> str:
    """Build SQL that assigns surrogate keys to source values missing from a stored lookup."""
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in lookup.columns)
    unmatched = f"""(
        FROM {source} ANTI JOIN {lookup.table} USING ({", ".join(lookup.columns)}) WHERE {not_null})"""
    max_id = f"(SELECT coalesce(max({lookup.id_column}), 0) FROM {lookup.table})"
    return sql.with_surrogate_keys(
        unmatched, lookup.id_column, lookup.columns, after=max_id
    )


def _select_members(lookup: Lookup, members: str, is_new: bool) -> str:
    value_columns = (
        "ping_result, ping_date" if lookup == PING else f"{lookup.columns[0]} AS member"
    )
    return f"""
    SELECT '{lookup.name}' AS dimension, {lookup.id_column} AS member_id, {value_columns},
        {is_new} AS is_new
    FROM {members}"""


DIM_BUILD = " UNION ALL ".join(
    f"""SELECT '{lookup.name}' AS dimension, member_id, {lookup.columns[0]} AS member
    FROM {sql.with_surrogate_keys(sql.OPEN_VERSIONS, "member_id", lookup.columns)}"""
    for lookup in (ADDRESS, PHONE, ROUTE)
)

DIM_BUILD_COMPOSITE = f"SELECT * FROM {sql.with_surrogate_keys(sql.OPEN_VERSIONS, 'ping_id', PING.columns)}"

ASSIGN_SURROGATE_KEYS = f"""
SELECT * FROM {sql.with_surrogate_keys(sql.OPEN_VERSIONS, "customer_id", ["entity_id", "email"])}
"""

_STORED_AND_ADDED = " UNION ALL BY NAME ".join(
    _select_members(lookup, members, is_new)
    for lookup in LOOKUPS
    for members, is_new in (
        (lookup.table, False),
        (new_members_sql("seen", lookup), True),
    )
)

DIM_EXTEND = f"""
WITH seen AS {sql.fingerprinted_rows("source_snapshots")}
SELECT dimension, member_id, member, ping_result, ping_date, is_new FROM ({_STORED_AND_ADDED})
"""

DIM_CALENDAR = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS calendar_date, {sql.day_id("d")} AS date_id
    FROM generate_series(DATE '2025-01-01', DATE '2045-12-31', INTERVAL 1 DAY) AS series(d))
SELECT *, date_id // 10000 AS year, date_id // 100 % 100 AS month, date_id % 100 AS day,
    dayname(calendar_date) AS weekday_name,
    if(isodow(calendar_date) >= 6, 'Ja', 'Nein') AS is_weekend,
    (SELECT count(*) FROM fact_versions WHERE valid_from_id = date_id) AS opened,
    (SELECT count(*) FROM fact_versions WHERE valid_to_id = date_id) AS closed
FROM days
"""

LOOKUP_KEYS = f"""
SELECT run_ts, entity_id, {sql.lookup_ids()} FROM {sql.fingerprinted_rows("source_snapshots")} v
"""

DIM_SCD1_UPSERT = f"""
SELECT entity_id, CASE WHEN d.entity_id IS NULL THEN c.email ELSE d.email END AS email,
    CASE WHEN c.entity_id IS NULL THEN 'inserted'
        WHEN d.entity_id IS NOT NULL AND d.email IS DISTINCT FROM c.email THEN 'updated'
        ELSE 'unchanged' END AS action
FROM dim_customer c FULL JOIN {sql.DAILY_DELTA} d USING (entity_id)
"""

DIM_CHANGED_MEMBERS = f"""
SELECT entity_id, if(c.entity_id IS NULL, 'new', 'changed') AS change,
    c.email AS old_email, v.email AS new_email
FROM {sql.CURRENT_VERSIONS} v LEFT JOIN dim_customer c USING (entity_id)
WHERE c.entity_id IS NULL OR c.email IS DISTINCT FROM v.email
"""

LATEST_CORRECTIONS = """(
    SELECT * FROM email_corrections WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY changed_at DESC, email DESC NULLS LAST) = 1)"""

APPLY_CORRECTIONS = f"""
SELECT entity_id, if(changed_at IS NULL, c.email, k.email) AS email,
    changed_at IS NOT NULL AS corrected
FROM dim_customer c LEFT JOIN {LATEST_CORRECTIONS} k USING (entity_id)
"""

DIM_CUSTOMER_PURGE = """
WITH ends AS (
    SELECT entity_id, valid_to FROM entity_history
    UNION ALL SELECT entity_id, valid_to FROM fact_versions)
SELECT entity_id,
    (SELECT max(valid_to) FROM ends e WHERE e.entity_id = c.entity_id) AS last_valid_to
FROM dim_customer c
ANTI JOIN (FROM ends WHERE valid_to IS NULL OR valid_to > TIMESTAMP '2025-03-03 06:00:00')
    USING (entity_id)
"""
