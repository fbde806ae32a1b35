"""Pieces of DuckDB SQL from which the statements beside the queries are put together."""

from collections.abc import Iterable

from histmart import sales
from histmart.queries import tables

TRACKED = ", ".join(sales.HISTORY.tracked)
FLAGS = ", ".join(sales.FLAGS)
HISTORY_COLUMNS = f"{TRACKED}, valid_from, valid_to, row_hash"

LAST_RUN = f"TIMESTAMP '{tables.LAST_RUN}'"
NEXT_RUN = f"TIMESTAMP '{tables.NEXT_RUN}'"


def digest(columns: Iterable[str]) -> str:
    """The fingerprint of the given expressions."""
    texts = ", ".join(
        f"coalesce(CAST({column} AS VARCHAR), 'NULL')" for column in columns
    )
    return f"sha256(concat_ws('|DM_NULL_SEPERATOR|', {texts}))"


def number_or_null(text: str) -> str:
    """The value of a finite decimal numeral."""
    return f"""CASE
        WHEN regexp_full_match({text}, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')
            AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def day_id(moment: str) -> str:
    """The calendar key of a timestamp."""
    return f"CAST(strftime({moment}, '%Y%m%d') AS INTEGER)"


def usable_address(email: str) -> str:
    """The address under which somebody can be reached, or null."""
    address = f"lower(trim({email}, ' '))"
    return f"""CASE WHEN regexp_full_match({address}, '[^@ ]+@[^@ ]+')
        AND {address} <> '{sales.PLACEHOLDER_EMAIL}' THEN {address} END"""


def covers(instant: str) -> str:
    """Whether a version is valid at an instant."""
    return f"(valid_from <= {instant} AND (valid_to IS NULL OR valid_to >= {instant}))"


def changed_columns(old: str, new: str) -> str:
    """The attributes in which the rows of two table aliases differ."""
    names = ", ".join(
        f"CASE WHEN {old}.{name} IS DISTINCT FROM {new}.{name} THEN '{name}' END"
        for name in sales.HISTORY.attributes
    )
    return f"concat_ws(',', {names})"


def latest_versions(condition: str = "true") -> str:
    """Each entity's latest stored version among those that meet a condition."""
    return f"""(
        SELECT * FROM entity_history WHERE entity_id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY entity_id ORDER BY valid_from DESC, row_hash DESC) = 1)"""


def with_surrogate_keys(
    rows: str, id_column: str, columns: Iterable[str], after: str = "0"
) -> str:
    """The distinct values of some columns with ascending ids."""
    names = ", ".join(columns)
    order = ", ".join(f"{name} NULLS FIRST" for name in columns)
    return f"""(
        SELECT {after} + row_number() OVER (ORDER BY {order}) AS {id_column}, {names}
        FROM (SELECT DISTINCT {names} FROM {rows}))"""


def new_lookups(rows: str) -> str:
    """Common table expressions ``new_dim_...`` for the four lookups built from some rows."""
    return ", ".join(
        f"new_{lookup.table} AS {with_surrogate_keys(rows, lookup.id_column, lookup.columns)}"
        for lookup in sales.LOOKUPS
    )


def lookup_ids(prefix: str = "") -> str:
    """The four lookup ids of the row with the alias ``v``."""
    return ", ".join(f"""(SELECT min({lookup.id_column}) FROM {prefix}{lookup.table} d
            WHERE {" AND ".join(f"d.{name} = v.{name}" for name in lookup.columns)})
            AS {lookup.id_column}""" for lookup in sales.LOOKUPS)


def fact_rows(versions: str, prefix: str = "") -> str:
    """The fact rows of some versions."""
    return f"""(
        SELECT row_hash, entity_id, status, valid_from, valid_to, {lookup_ids(prefix)}, {FLAGS},
            {day_id("valid_from")} AS valid_from_id, {day_id("valid_to")} AS valid_to_id
        FROM {versions} v)"""


def fingerprinted_rows(rows: str) -> str:
    """Snapshot rows with their fingerprints and stored types."""
    return f"""(
        SELECT * REPLACE (
            {number_or_null("ping_result")} AS ping_result,
            CAST(ping_date AS TIMESTAMP) AS ping_date)
        FROM (SELECT *, {digest(sales.HISTORY.tracked)} AS row_hash FROM {rows}))"""


def distinct_snapshot_rows(rows: str = "source_snapshots") -> str:
    """The distinct raw rows of each run and key, with their number."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY run_ts, entity_id) AS variants
        FROM (SELECT DISTINCT run_ts, {TRACKED} FROM {rows} WHERE entity_id IS NOT NULL))"""


RUNS = """(
    SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run_no
    FROM (SELECT DISTINCT run_ts FROM source_snapshots))"""

FIRST_SNAPSHOT = """(
    SELECT * FROM source_snapshots WHERE run_ts = (SELECT min(run_ts) FROM source_snapshots))"""

EMPTY_HISTORY = "(SELECT * FROM entity_history WHERE false)"

OPEN_VERSIONS = "(SELECT * FROM entity_history WHERE valid_to IS NULL)"

OPENED_IN_LAST_RUN = (
    f"valid_to IS NULL AND CAST(valid_from AS DATE) = CAST({LAST_RUN} AS DATE)"
)

CURRENT_VERSIONS = latest_versions("valid_to IS NULL")

DAILY_DELTA = latest_versions(OPENED_IN_LAST_RUN)

DEDUPLICATED_VERSIONS = """(
    SELECT * FROM entity_history WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, valid_from ORDER BY row_hash DESC) = 1)"""


def after_each_run(
    start: str, rows: str = "source_snapshots", purge: bool = True
) -> str:
    """The history after every run, numbered by ``run_no``, applying one snapshot at a time."""
    kept = (
        "valid_to IS NULL OR valid_to > run_ts - INTERVAL 365 DAY" if purge else "true"
    )
    return f"""(
        WITH RECURSIVE
        incoming AS MATERIALIZED (
            SELECT DISTINCT ON (run_ts, entity_id) * FROM {fingerprinted_rows(distinct_snapshot_rows(rows))}),
        steps AS (
            SELECT CAST(0 AS BIGINT) AS run_no, true AS is_version, * FROM {start}
            UNION ALL BY NAME SELECT 0 AS run_no, false AS is_version
        ),
        walk AS (
            SELECT * FROM steps
            UNION ALL (
                WITH run AS (
                    SELECT r.* FROM {RUNS} r
                    JOIN walk w ON r.run_no = w.run_no + 1 AND NOT w.is_version),
                today AS (SELECT i.* FROM incoming i JOIN run USING (run_ts)),
                stored AS (
                    SELECT w.*, coalesce(t.variants > 1, false) AS frozen,
                        coalesce(w.valid_to IS NULL AND w.row_hash = t.row_hash AND w.valid_from
                            = max(w.valid_from) OVER (PARTITION BY w.entity_id), false) AS stays
                    FROM walk w LEFT JOIN today t USING (entity_id))
                SELECT run_no, is_version, {HISTORY_COLUMNS} FROM (
                    SELECT run.*, is_version, {TRACKED}, valid_from, row_hash,
                        coalesce(valid_to, CASE WHEN is_version AND NOT frozen AND NOT stays
                            THEN run_ts - INTERVAL 1 MINUTE END) AS valid_to
                    FROM stored JOIN run ON run.run_no = stored.run_no + 1
                    UNION ALL
                    SELECT run_ts, run_no, true, {TRACKED}, run_ts, row_hash, NULL
                    FROM today JOIN run USING (run_ts)
                    WHERE variants = 1
                        AND entity_id NOT IN (SELECT entity_id FROM stored WHERE stays))
                WHERE {kept}))
        SELECT * EXCLUDE (is_version) FROM walk WHERE is_version)"""


def after_all_runs(
    start: str, rows: str = "source_snapshots", purge: bool = True
) -> str:
    """The last state of ``run_by_run``."""
    return f"""(
        SELECT {HISTORY_COLUMNS} FROM {after_each_run(start, rows, purge)}
        WHERE run_no = (SELECT count(DISTINCT run_ts) FROM source_snapshots))"""
