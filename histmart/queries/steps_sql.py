"""DuckDB SQL equivalents of the queries in ``steps``."""

from histmart.queries import shared_sql as sql
from histmart.queries.shared_sql import TRACKED
from histmart.sales import FLAGS

_EVENT_TIME = "replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"

ROW_FINGERPRINT = f"""
SELECT event_id,
    {sql.digest(["event_id", _EVENT_TIME, "user_id", "event_type", "value", "props"])} AS row_hash
FROM events
"""

PROJECT_LAYOUT = """
SELECT entity_id AS customer_number, status AS sales_status, email AS contact,
    valid_from AS since, valid_to AS until
FROM entity_history
"""

FILTER_CURRENT = f"SELECT * FROM {sql.OPEN_VERSIONS}"

FILTER_OPENED_ON = f"SELECT * FROM entity_history WHERE {sql.OPENED_IN_LAST_RUN}"

FILTER_CHANGED = """
SELECT k.*, c.email AS stored_email
FROM email_corrections k JOIN dim_customer c USING (entity_id)
WHERE k.email IS DISTINCT FROM c.email
"""

STAMP_VALIDITY = f"""
SELECT {TRACKED}, run_ts AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, row_hash
FROM {sql.fingerprinted_rows(sql.FIRST_SNAPSHOT)}
"""

DETECT_NEW_OR_CHANGED = f"""
SELECT run_ts, {TRACKED}, row_hash
FROM {sql.fingerprinted_rows("source_snapshots")} ANTI JOIN {sql.OPEN_VERSIONS} USING (row_hash)
"""

DIM_NEW_MEMBERS = f"""
SELECT entity_id, email FROM {sql.CURRENT_VERSIONS} ANTI JOIN dim_customer USING (entity_id)
"""

LOOKUP_KEY = f"""
SELECT entity_id, valid_from, address_class, address_id
FROM (SELECT *, {sql.lookup_ids()} FROM entity_history v)
"""

LOOKUP_COMPOSITE_KEY = f"""
SELECT run_ts, entity_id, ping_result, ping_date, ping_id
FROM (SELECT *, {sql.lookup_ids()} FROM {sql.fingerprinted_rows("source_snapshots")} v)
"""

FIND_SUPERSEDED = """
SELECT * FROM entity_history h
WHERE valid_from < (SELECT max(valid_from) FROM entity_history l WHERE l.entity_id = h.entity_id)
"""

MATCH_KEYS = (
    "SELECT * FROM fact_versions SEMI JOIN deleted_stage USING (row_hash, valid_from)"
)

DISTINCT_MEMBERS = (
    "SELECT DISTINCT address_class, phone_type, route_category FROM source_snapshots"
)

LATEST_VERSION_START = (
    f"SELECT entity_id, valid_from AS latest_start FROM {sql.latest_versions()}"
)

CAST_NUMERIC = f"""
SELECT run_ts, entity_id, {sql.number_or_null("ping_result")} AS ping_result,
    {", ".join(f"CAST({flag} AS BIGINT) AS {flag}" for flag in FLAGS)}
FROM source_snapshots
"""

CAST_TEMPORAL = """
SELECT CAST(run_ts AS DATE) AS run_day, entity_id, CAST(ping_date AS TIMESTAMP) AS ping_date
FROM source_snapshots
"""

DATE_KEY = f"""
SELECT entity_id, valid_from, valid_to,
    {sql.day_id("valid_from")} AS valid_from_id, {sql.day_id("valid_to")} AS valid_to_id
FROM entity_history
"""

CALENDAR_ATTRIBUTES = """
SELECT entity_id, valid_from, CAST(year(valid_from) AS INTEGER) AS year,
    CAST(month(valid_from) AS INTEGER) AS month, CAST(day(valid_from) AS INTEGER) AS day,
    dayname(valid_from) AS weekday_name
FROM entity_history
"""

WEEKEND_FLAG = """
SELECT entity_id, valid_from, ping_date,
    CASE isodow(ping_date) >= 6 WHEN true THEN 'Ja' WHEN false THEN 'Nein' END AS is_weekend
FROM entity_history
"""
