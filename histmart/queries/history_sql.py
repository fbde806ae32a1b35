"""DuckDB reference SQL for the queries in ``history``."""

from histmart.queries import shared_sql as sql
from histmart.queries.shared_sql import HISTORY_COLUMNS, NEXT_RUN, TRACKED
from histmart.sales import HISTORY

SCAN_SNAPSHOT = f"SELECT run_ts, {TRACKED}, row_hash FROM {sql.fingerprinted_rows('source_snapshots')}"

SCD2_INITIAL_LOAD = f"""
SELECT {TRACKED}, run_ts AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, row_hash
FROM {sql.fingerprinted_rows(sql.distinct_snapshot_rows(sql.FIRST_SNAPSHOT))}
WHERE variants = 1
"""

SCD2_APPLY_SNAPSHOT = f"""
SELECT {HISTORY_COLUMNS} FROM {sql.after_each_run("entity_history")} WHERE run_no = 1
"""

SCD2_RESUME_RUNS = f"SELECT * FROM {sql.after_all_runs('entity_history')}"

SCD2_BACKFILL = f"SELECT * FROM {sql.after_all_runs(sql.EMPTY_HISTORY)}"

SNAPSHOT_QUARANTINE = f"""
SELECT {TRACKED}, run_ts, if(entity_id IS NULL, 'null_key', 'conflict') AS reject_reason
FROM source_snapshots
ANTI JOIN (FROM {sql.distinct_snapshot_rows()} WHERE variants = 1) USING (run_ts, entity_id)
"""

_ON_TIME_ROWS = "(SELECT * FROM source_snapshots WHERE landed_at <= run_ts)"

SCD2_RESTATE_LATE_ROWS = f"""
SELECT entity_id, valid_from, row_hash,
    CASE WHEN a.row_hash IS NULL THEN 'insert' WHEN b.row_hash IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    a.valid_to AS old_valid_to, b.valid_to AS new_valid_to
FROM {sql.after_all_runs(sql.EMPTY_HISTORY, _ON_TIME_ROWS, purge=False)} a
FULL JOIN {sql.after_all_runs(sql.EMPTY_HISTORY, purge=False)} b
    USING (entity_id, valid_from, row_hash)
WHERE a.row_hash IS DISTINCT FROM b.row_hash OR a.valid_to IS DISTINCT FROM b.valid_to
"""

SCD2_INSERT_VERSIONS = f"""
SELECT {TRACKED}, {NEXT_RUN} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, row_hash
FROM {sql.fingerprinted_rows(sql.FIRST_SNAPSHOT)}
WHERE row_hash NOT IN (SELECT row_hash FROM {sql.OPEN_VERSIONS})
"""

SCD2_CLOSE_SUPERSEDED = f"""
SELECT * REPLACE (CASE
    WHEN valid_to IS NULL AND entity_id IS NOT NULL
        AND valid_from < max(valid_from) OVER (PARTITION BY entity_id)
    THEN {NEXT_RUN} - INTERVAL 1 MINUTE ELSE valid_to END AS valid_to)
FROM entity_history
"""

_MISSING_FROM_SNAPSHOT = f"""
valid_to IS NULL AND NOT EXISTS (FROM {sql.FIRST_SNAPSHOT} s WHERE s.entity_id = h.entity_id)
"""

DETECT_DELETED = f"SELECT entity_id, valid_from, row_hash FROM entity_history h WHERE {_MISSING_FROM_SNAPSHOT}"

SCD2_CLOSE_DELETED = f"""
SELECT * REPLACE (CASE WHEN {_MISSING_FROM_SNAPSHOT}
    THEN (SELECT min(run_ts) FROM source_snapshots) - INTERVAL 1 MINUTE
    ELSE valid_to END AS valid_to)
FROM entity_history h
"""

SCD2_PURGE_EXPIRED = f"""
SELECT * FROM entity_history WHERE (valid_to <= {NEXT_RUN} - INTERVAL 365 DAY) IS NOT TRUE
"""

SCD2_ROLLBACK_RUN = """
SELECT * REPLACE (
    CASE WHEN valid_to < TIMESTAMP '2026-03-01 05:59:00' THEN valid_to END AS valid_to)
FROM entity_history
WHERE valid_from < TIMESTAMP '2026-03-01 06:00:00'
"""

HISTORY_REPAIR_INTERVALS = f"""
WITH kept AS (
    SELECT * FROM entity_history
    WHERE entity_id IS NOT NULL AND (valid_to < valid_from) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY entity_id, valid_from ORDER BY row_hash DESC) = 1),
mended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from) AS next_start,
        CASE WHEN coalesce(valid_to, TIMESTAMP 'infinity') > next_start
            THEN greatest(next_start - INTERVAL 1 MINUTE, valid_from) ELSE valid_to END AS new_end
    FROM kept)
SELECT {TRACKED}, valid_from, new_end AS valid_to, row_hash,
    new_end IS DISTINCT FROM mended.valid_to AS repaired
FROM mended
"""

_REMAINING_TRACKED_COLUMNS = HISTORY.without("ping_result", "ping_date").tracked
_REMAINING_TRACKED_SQL = ", ".join(_REMAINING_TRACKED_COLUMNS)

HISTORY_RETRACK = f"""
WITH marked AS (
    SELECT *, lag(entity_id) OVER w IS NULL
        OR {" OR ".join(f"lag({name}) OVER w IS DISTINCT FROM {name}" for name in _REMAINING_TRACKED_COLUMNS)}
        OR (lag(valid_to) OVER w < valid_from - INTERVAL 1 MINUTE) IS TRUE AS begins
    FROM {sql.DEDUPLICATED_VERSIONS}
    WINDOW w AS (PARTITION BY entity_id ORDER BY valid_from)),
chained AS (
    SELECT *, count_if(begins) OVER (PARTITION BY entity_id ORDER BY valid_from) AS chain
    FROM marked)
SELECT {_REMAINING_TRACKED_SQL}, min(valid_from) AS valid_from, last(valid_to ORDER BY valid_from) AS valid_to,
    {sql.digest(_REMAINING_TRACKED_COLUMNS)} AS row_hash, count(*) AS merged_versions
FROM chained
GROUP BY chain, {_REMAINING_TRACKED_SQL}
"""

SNAPSHOT_CHANGE_FEED = f"""
WITH states AS (SELECT * FROM {sql.distinct_snapshot_rows()} JOIN {sql.RUNS} USING (run_ts)),
pairs AS (
    SELECT coalesce(b.run_no, a.run_no + 1) AS run_no,
        coalesce(b.entity_id, a.entity_id) AS entity_id,
        CASE WHEN a.entity_id IS NULL THEN 'insert' WHEN b.entity_id IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        CASE WHEN a.entity_id = b.entity_id THEN {sql.changed_columns("a", "b")} END
            AS changed_columns
    FROM (SELECT DISTINCT ON (run_no, entity_id) * FROM states) a
    FULL JOIN (SELECT DISTINCT ON (run_no, entity_id) * FROM states) b
        ON a.entity_id = b.entity_id AND a.run_no + 1 = b.run_no
    WHERE coalesce(a.variants, 1) = 1 AND coalesce(b.variants, 1) = 1)
SELECT run_ts, entity_id, change, changed_columns
FROM pairs JOIN {sql.RUNS} USING (run_no)
WHERE run_no > 1 AND changed_columns IS DISTINCT FROM ''
"""
