"""DuckDB reference SQL for the queries in ``quality``."""

from histmart.queries import shared_sql as sql
from histmart.queries.quality import DIMENSION_KEYS
from histmart.queries.shared_sql import TRACKED
from histmart.sales import FLAGS, HISTORY, LOOKUPS

CHECK_SNAPSHOT_KEYS = f"""
SELECT run_ts, entity_id,
    CASE WHEN entity_id IS NULL THEN 'null_key'
        WHEN count(DISTINCT row({TRACKED})) > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
    count(*) AS row_count, count(DISTINCT row({TRACKED})) AS variants
FROM source_snapshots
GROUP BY run_ts, entity_id
HAVING entity_id IS NULL OR count(*) > 1
"""

_DIMENSION_KEYS = " UNION ALL ".join(
    f"SELECT '{table}', {key}, NULL FROM {table}"
    for table, key in DIMENSION_KEYS.items()
)

CHECK_PRIMARY_KEY = f"""
WITH keys(table_name, key_id, valid_from) AS (
    SELECT 'entity_history', entity_id, valid_from FROM entity_history
    UNION ALL SELECT 'fact_versions', entity_id, valid_from FROM fact_versions
    UNION ALL {_DIMENSION_KEYS})
SELECT *, if(key_id IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING key_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY = " UNION ALL ".join(
    f"""SELECT '{key}' AS column_name, {key} AS missing_id, count(*) AS fact_rows,
        count(*) - count(valid_to) AS open_rows
    FROM fact_versions ANTI JOIN {table} USING ({key})
    WHERE {key} IS NOT NULL
    GROUP BY {key}""" for table, key in DIMENSION_KEYS.items()
)

CHECK_NATURAL_KEYS = " UNION ALL ".join(
    f"""SELECT '{lookup.name}' AS dimension, {lookup.id_column} AS member_id,
        min({lookup.id_column}) OVER same_value AS kept_id,
        (SELECT count(*) FROM fact_versions f WHERE f.{lookup.id_column} = d.{lookup.id_column})
            AS fact_rows
    FROM {lookup.table} d
    WINDOW same_value AS (PARTITION BY {", ".join(lookup.columns)})
    QUALIFY count(*) OVER same_value > 1""" for lookup in LOOKUPS
)

CHECK_HISTORY_INTERVALS = """
WITH versions AS (
    SELECT *, count(*) AS copies FROM entity_history WHERE entity_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, valid_from) AS same_start,
        (SELECT min(n.valid_from) FROM versions n
            WHERE n.entity_id = v.entity_id AND n.valid_from > v.valid_from) AS next_start
    FROM versions v)
SELECT entity_id, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
    count(DISTINCT valid_from) FILTER (same_start > 1) AS tied_starts,
    count(*) FILTER (valid_to IS NULL) AS open_versions,
    count(*) FILTER (valid_to < valid_from) AS inverted,
    count(*) FILTER (coalesce(valid_to, TIMESTAMP 'infinity') > next_start) AS overlapping
FROM compared
GROUP BY entity_id
HAVING open_versions > 1 OR greatest(repeated_rows, tied_starts, inverted, overlapping) > 0
"""

_VALUES_DIFFER = " OR ".join(
    f"f.{name} IS DISTINCT FROM h.{name}" for name in ("status", *FLAGS)
)

RECONCILE_FACT_HISTORY = f"""
WITH compared AS (
    SELECT entity_id, valid_from, row_hash,
        coalesce(max(h.copies), 0) AS history_rows, count(f.row_hash) AS fact_rows,
        bool_or(f.valid_to IS DISTINCT FROM h.valid_to) AS other_end,
        bool_or({_VALUES_DIFFER}) AS other_values
    FROM (SELECT *, count(*) AS copies FROM entity_history GROUP BY ALL) h
    FULL JOIN fact_versions f USING (entity_id, valid_from, row_hash)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL)
SELECT entity_id, valid_from, row_hash,
    CASE WHEN fact_rows = 0 THEN 'missing_in_fact' WHEN history_rows = 0 THEN 'missing_in_history'
        WHEN other_end THEN 'end_differs' WHEN other_values THEN 'values_differ'
        WHEN fact_rows <> history_rows THEN 'count_differs' END AS problem,
    history_rows, fact_rows
FROM compared
WHERE problem IS NOT NULL
"""

_LOOKUP_RESULTS = " UNION ALL ".join(
    f"""SELECT run_ts, '{lookup.name}' AS dimension, {lookup.id_column} AS member_id,
        {" || ' ' || ".join(f"CAST({name} AS VARCHAR)" for name in lookup.columns)} AS member
    FROM keyed""" for lookup in LOOKUPS
)

LOOKUP_MISS_REPORT = f"""
WITH keyed AS (SELECT *, {sql.lookup_ids()} FROM {sql.fingerprinted_rows("source_snapshots")} v)
SELECT run_ts, dimension, count(*) - count(member) AS null_rows, count(member_id) AS matched_rows,
    count(member) - count(member_id) AS unseen_rows,
    count(DISTINCT member) FILTER (member_id IS NULL) AS unseen_values
FROM ({_LOOKUP_RESULTS})
GROUP BY ALL
"""

PING_CAST_REPORT = f"""
SELECT ping_result AS raw_value, {sql.number_or_null("ping_result")} AS cast_value,
    CASE WHEN ping_result IS NULL THEN 'missing' WHEN cast_value IS NULL THEN 'lost'
        ELSE 'parsed' END AS outcome,
    count(*) AS row_count, count(DISTINCT entity_id) AS entities
FROM source_snapshots
GROUP BY ping_result
"""

SNAPSHOT_PROFILE = " UNION ALL ".join(
    f"""SELECT run_ts, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        max(holders) AS top_count
    FROM (
        SELECT run_ts, {name}, count({name}) OVER (PARTITION BY run_ts, {name}) AS holders
        FROM source_snapshots)
    GROUP BY run_ts""" for name in HISTORY.tracked
)

SNAPSHOT_RUN_SUMMARY = f"""
WITH histories AS MATERIALIZED {sql.after_each_run(sql.EMPTY_HISTORY, purge=False)},
known AS (
    SELECT run_no + 1 AS run_no, entity_id, max(row_hash) FILTER (valid_to IS NULL) AS open_hash
    FROM histories GROUP BY histories.run_no, entity_id),
present AS (
    SELECT DISTINCT ON (run_no, entity_id) run_no, entity_id, variants, row_hash
    FROM {sql.fingerprinted_rows(sql.distinct_snapshot_rows())} JOIN {sql.RUNS} USING (run_ts)),
keys AS (
    SELECT run_no, CASE
        WHEN variants > 1 THEN 'conflicting'
        WHEN variants IS NULL THEN if(open_hash IS NULL, NULL, 'deleted')
        WHEN known.entity_id IS NULL THEN 'first_seen'
        WHEN open_hash IS NULL THEN 'returned'
        ELSE if(open_hash = row_hash, 'unchanged', 'changed') END AS outcome
    FROM present FULL JOIN known USING (run_no, entity_id))
SELECT run_ts,
    (SELECT count(*) FROM source_snapshots s WHERE s.run_ts = r.run_ts) AS source_rows,
    count(*) FILTER (outcome = 'conflicting') AS conflicting,
    count(*) FILTER (outcome = 'first_seen') AS first_seen,
    count(*) FILTER (outcome = 'returned') AS returned,
    count(*) FILTER (outcome = 'changed') AS changed,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    count(*) FILTER (outcome = 'deleted') AS deleted,
    (SELECT count(*) FROM histories h WHERE h.run_no = r.run_no AND valid_to IS NULL) AS open_after
FROM {sql.RUNS} r LEFT JOIN keys ON keys.run_no = r.run_no
GROUP BY r.run_ts, r.run_no
"""
