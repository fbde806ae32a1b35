"""DuckDB SQL equivalents of the queries in ``reports``."""

from histmart.queries import shared_sql as sql
from histmart.queries.shared_sql import FLAGS

_EFFECTIVE_VALID_TO = "coalesce(valid_to, TIMESTAMP 'infinity')"

STAR_CURRENT_VIEW = f"""
SELECT entity_id, valid_from, status, {FLAGS}, email,
    address_class, phone_type, route_category, ping_result, ping_date
FROM fact_versions
LEFT JOIN dim_customer USING (entity_id)
LEFT JOIN dim_address USING (address_id)
LEFT JOIN dim_phone USING (phone_id)
LEFT JOIN dim_route USING (route_id)
LEFT JOIN dim_ping USING (ping_id)
WHERE valid_to IS NULL
"""

MARKETABLE_AUDIENCE = f"""
WITH entities AS (
    SELECT entity_id, {sql.usable_address("email")} AS address,
        count(*) = count(*) FILTER (is_marketable = 1 AND is_blacklisted = 0) AS eligible,
        count(*) FILTER (is_blacklisted = 1) > 0 AS blocked
    FROM fact_versions JOIN dim_customer USING (entity_id)
    WHERE valid_to IS NULL
    GROUP BY entity_id, email)
SELECT address, min(entity_id) AS entity_id, count(*) AS entities
FROM entities ANTI JOIN (FROM entities WHERE blocked) USING (address)
WHERE eligible AND address IS NOT NULL
GROUP BY address
"""

SEGMENT_CUBE = """
SELECT CAST(grouping(route_category, phone_type, status) AS INTEGER) AS rolled_up,
    route_category, phone_type, status, count(DISTINCT entity_id) AS entities,
    count(DISTINCT entity_id) FILTER (is_customer = 1) AS customers,
    count(DISTINCT entity_id) FILTER (is_marketable = 1) AS marketable,
    count(DISTINCT entity_id) FILTER (is_blacklisted = 1) AS blacklisted,
    count(DISTINCT entity_id) FILTER (is_public = 1) AS public_bodies
FROM fact_versions LEFT JOIN dim_route USING (route_id) LEFT JOIN dim_phone USING (phone_id)
WHERE valid_to IS NULL AND entity_id IS NOT NULL
GROUP BY CUBE (route_category, phone_type, status)
HAVING count(*) > 0
"""

DAILY_STOCK = f"""
SELECT CAST(noon AS DATE) AS calendar_date, count(DISTINCT entity_id) AS entities,
    count(DISTINCT entity_id) FILTER (is_customer = 1) AS customers,
    count(DISTINCT entity_id) FILTER (is_marketable = 1) AS marketable,
    count(DISTINCT entity_id) FILTER (is_blacklisted = 1) AS blacklisted
FROM generate_series(
    TIMESTAMP '2025-01-01 12:00:00', TIMESTAMP '2026-03-02 12:00:00', INTERVAL 1 DAY) AS days(noon)
LEFT JOIN fact_versions ON noon BETWEEN valid_from AND {_EFFECTIVE_VALID_TO}
GROUP BY noon
"""

MONTH_END_SNAPSHOT = f"""
WITH instants AS (
    SELECT next_month - INTERVAL 12 HOUR AS noon
    FROM generate_series(DATE '2025-02-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS m(next_month))
SELECT {sql.day_id("noon")} AS date_id, entity_id, valid_from, status, route_category, {FLAGS},
    CAST(CAST(noon AS DATE) - CAST(valid_from AS DATE) AS INTEGER) AS age_days
FROM instants JOIN entity_history ON noon BETWEEN valid_from AND {_EFFECTIVE_VALID_TO}
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY noon, entity_id ORDER BY valid_from DESC, row_hash DESC) = 1
"""

MONTHLY_CUSTOMER_MOVEMENTS = f"""
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start, m - INTERVAL 12 HOUR AS opens,
        m + INTERVAL 1 MONTH - INTERVAL 12 HOUR AS closes
    FROM generate_series(DATE '2025-02-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS series(m)),
states AS (
    SELECT month_start, entity_id,
        count(*) FILTER ({sql.covers("opens")}) > 0 AS was_present,
        count(*) FILTER ({sql.covers("closes")}) > 0 AS now_present,
        count(*) FILTER ({sql.covers("opens")} AND is_customer = 1) > 0 AS was_customer,
        count(*) FILTER ({sql.covers("closes")} AND is_customer = 1) > 0 AS now_customer
    FROM months LEFT JOIN fact_versions ON valid_from <= closes AND entity_id IS NOT NULL
    GROUP BY ALL)
SELECT month_start, count(*) FILTER (was_customer) AS opening,
    count(*) FILTER (now_customer AND NOT was_customer AND was_present) AS won,
    count(*) FILTER (now_customer AND NOT was_present) AS arrived,
    count(*) FILTER (was_customer AND NOT now_customer AND now_present) AS lost,
    count(*) FILTER (was_customer AND NOT now_present) AS deleted,
    count(*) FILTER (now_customer) AS closing
FROM states
GROUP BY month_start
"""

COHORT_CONVERSION = """
WITH entities AS (
    SELECT min(valid_from) AS began, min(valid_from) FILTER (is_customer = 1) AS win,
        CAST(win AS DATE) - CAST(began AS DATE) AS delay
    FROM fact_versions WHERE entity_id IS NOT NULL GROUP BY entity_id)
SELECT CAST(date_trunc('month', began) AS DATE) AS cohort_month, count(*) AS prospects,
    count(win) AS won, count(*) FILTER (delay <= 30) AS won_30,
    count(*) FILTER (delay <= 90) AS won_90, count(*) FILTER (delay <= 180) AS won_180,
    median(delay) AS median_days
FROM entities
WHERE win IS NULL OR win > began
GROUP BY ALL
"""

PING_FRESHNESS = f"""
SELECT phone_type,
    CASE WHEN age IS NULL THEN 'never' WHEN age > 365 THEN 'older' WHEN age > 90 THEN 'year'
        WHEN age > 30 THEN 'quarter' ELSE 'month' END AS age_band,
    count(*) AS entities, count(*) FILTER (is_marketable = 1) AS marketable,
    count(*) - count(ping_result) AS without_result
FROM (SELECT *, DATE '2026-03-02' - CAST(ping_date AS DATE) AS age FROM {sql.CURRENT_VERSIONS})
GROUP BY ALL
"""
