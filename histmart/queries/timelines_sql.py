"""DuckDB SQL equivalents of the queries in ``timelines``."""

from histmart.queries import shared_sql as sql
from histmart.sales import HISTORY


def _as_of_sql(timestamp: str) -> str:
    return sql.latest_versions(sql.covers(f"TIMESTAMP '{timestamp}'"))


HISTORY_AS_OF = f"SELECT * FROM {_as_of_sql('2025-10-15 12:00:00')}"

POINT_IN_TIME_LOOKUP = """
SELECT c.entity_id, changed_at, c.email, valid_from, row_hash, status, is_blacklisted,
    h.email AS email_then
FROM (SELECT *, row_number() OVER () AS record FROM email_corrections) c
LEFT JOIN entity_history h ON h.entity_id = c.entity_id
    AND changed_at BETWEEN valid_from AND coalesce(valid_to, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY record ORDER BY valid_from DESC, row_hash DESC) = 1
"""

HISTORY_DIFF_BETWEEN = f"""
SELECT entity_id,
    CASE WHEN a.entity_id IS NULL THEN 'added' WHEN b.entity_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    a.valid_from AS old_valid_from, b.valid_from AS new_valid_from,
    CASE WHEN a.entity_id = b.entity_id THEN {sql.changed_columns("a", "b")} END AS changed_columns
FROM {_as_of_sql("2025-06-30 12:00:00")} a
FULL JOIN {_as_of_sql("2025-12-31 12:00:00")} b USING (entity_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

ENTITY_LIFECYCLES = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id, row_hash ORDER BY valid_from) AS visit,
        epoch_us(lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from))
            - epoch_us(valid_to) AS gap
    FROM {sql.DEDUPLICATED_VERSIONS})
SELECT entity_id, min(valid_from) AS first_seen, count(*) AS versions,
    count(*) FILTER (visit > 1) AS recurrences, count(*) FILTER (gap > 60000000) AS absences,
    max(gap // 1000000) FILTER (gap > 60000000) AS longest_absence_seconds,
    last(valid_to ORDER BY valid_from) AS deleted_at
FROM versions
GROUP BY entity_id
"""

_COLUMN_CHANGES = " UNION ALL ".join(
    f"""SELECT entity_id, valid_from, '{name}' AS column_name, {name} IS NULL AS to_null,
        lag({name}) OVER w IS NULL AS from_null
    FROM versions
    WINDOW w AS (PARTITION BY entity_id ORDER BY valid_from)
    QUALIFY row_number() OVER w > 1 AND lag({name}) OVER w IS DISTINCT FROM {name}"""
    for name in HISTORY.attributes
)

ATTRIBUTE_CHANGE_RATES = f"""
WITH versions AS {sql.DEDUPLICATED_VERSIONS},
singles AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, valid_from) AS causes
    FROM ({_COLUMN_CHANGES}))
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month_start, column_name,
    count(*) AS changes, count(*) FILTER (to_null) AS to_null,
    count(*) FILTER (from_null) AS from_null, count(*) FILTER (causes = 1) AS sole_cause,
    count(DISTINCT entity_id) AS entities
FROM singles
GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""
WITH spells AS (
    SELECT entity_id, valid_from, status FROM {sql.DEDUPLICATED_VERSIONS}
    WINDOW w AS (PARTITION BY entity_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status),
steps AS (
    SELECT entity_id, status AS from_status, lead(status) OVER w AS to_status,
        epoch_us(lead(valid_from) OVER w) - epoch_us(valid_from) AS lasted
    FROM spells
    WINDOW w AS (PARTITION BY entity_id ORDER BY valid_from))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT entity_id) AS entities,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(lasted) / 86400000000 AS mean_days
FROM steps
WHERE lasted IS NOT NULL
GROUP BY from_status, to_status
"""

MOST_CHANGED_ENTITIES = """
WITH counted AS (
    SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month_start, entity_id,
        count(DISTINCT (valid_from, row_hash)) AS versions,
        count(DISTINCT row_hash) AS distinct_states
    FROM entity_history WHERE entity_id IS NOT NULL GROUP BY ALL)
SELECT month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY versions DESC, entity_id) AS INTEGER)
        AS place,
    entity_id, versions, distinct_states
FROM counted
QUALIFY place <= 10
"""

RETENTION_FORECAST = """
WITH dated AS (
    SELECT entity_id, valid_to + INTERVAL 365 DAY AS due,
        valid_to = max(coalesce(valid_to, TIMESTAMP 'infinity')) OVER (PARTITION BY entity_id)
            AS is_last
    FROM entity_history)
SELECT CAST(date_trunc('month', due) AS DATE) AS month_start, count(*) AS due_rows,
    count(*) FILTER (due <= TIMESTAMP '2026-03-03 06:00:00') AS overdue_rows,
    count(DISTINCT entity_id) FILTER (is_last) AS vanishing_entities
FROM dated
WHERE due IS NOT NULL
GROUP BY ALL
"""

VERSION_SURVIVAL = """
WITH lives AS (
    SELECT status, valid_to IS NOT NULL AS closed, CAST(
        coalesce(CAST(valid_to AS DATE), DATE '2026-03-02') - CAST(valid_from AS DATE)
        AS INTEGER) AS days
    FROM (SELECT DISTINCT * FROM entity_history WHERE entity_id IS NOT NULL)),
endings AS (
    SELECT status, days, count(*) AS ended FROM lives WHERE closed AND days >= 0 GROUP BY ALL),
risks AS (
    SELECT status, days, (SELECT count(*) FROM lives l
        WHERE l.status IS NOT DISTINCT FROM e.status AND l.days >= e.days) AS at_risk, ended
    FROM endings e)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY status ORDER BY days) AS survival
FROM risks
"""

ENTITY_CLUSTERS_BY_EMAIL = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT entity_id, {sql.usable_address("email")} AS address
    FROM entity_history WHERE entity_id IS NOT NULL),
reached AS (
    SELECT entity_id, entity_id AS other FROM holders
    UNION
    SELECT r.entity_id, b.entity_id
    FROM reached r JOIN holders a ON a.entity_id = r.other JOIN holders b USING (address))
SELECT entity_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY entity_id
"""
