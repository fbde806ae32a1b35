"""Key constraints as queries that return the violations, since Parquet enforces none."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.predicates import all_not_null
from histmart.operators.rows import union_all
from histmart.spec import HistorySpec

PROBLEM = "problem"
ROW_COUNT = "row_count"

_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Two tables' intervals are summed up in this many buckets of keys, by one 64-bit hash per seed.
_BUCKETS = 1024
_CHECKSUM_SEEDS = (1, 2)


def find_primary_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key values whose ``problem`` is ``null_key`` or ``duplicate``, with ``row_count``."""
    problem = F.when(~all_not_null(key), "null_key").when(
        F.col(ROW_COUNT) > 1, "duplicate"
    )
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias(ROW_COUNT))
        .select(*key, problem.alias(PROBLEM), ROW_COUNT)
        .filter(F.isnotnull(PROBLEM))
    )


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: Sequence[str], *measures: Column
) -> DataFrame:
    """The child's key values that the parent lacks, with ``row_count`` and further ``measures``.

    A key with a null refers to nothing and is no violation. The child is aggregated before the
    join, so a hot key reaches it as one row.
    """
    used = (
        child.filter(all_not_null(key))
        .groupBy(*key)
        .agg(F.count("*").alias(ROW_COUNT), *measures)
    )
    return used.join(parent, list(key), "left_anti")


def find_star_schema_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    fact: str,
    parents: Sequence[str],
) -> DataFrame:
    """Check the primary keys of several tables and the fact's foreign keys in one aggregation.

    The fact refers to each of ``parents`` by that table's primary key columns. The result has
    ``table_name``, the ``key`` as JSON, ``row_count`` and the ``problem``: ``null_key``,
    ``duplicate``, or ``missing`` for a key that the fact uses and the table lacks.
    """
    columns = list(dict.fromkeys(name for key in primary_keys.values() for name in key))
    layout = ", ".join(
        f"`{name}`" for name in ("table_name", "_held", "_complete", *columns)
    )

    def entry(owner: str, held: bool) -> str:
        key = primary_keys[owner]
        filled = " AND ".join(f"`{name}` IS NOT NULL" for name in key)
        values = ", ".join(f"`{name}`" if name in key else "NULL" for name in columns)
        return f"'{owner}', {held}, {filled}, {values}"

    def entries(table: str) -> DataFrame:
        """Each row's own key and, for the fact, the keys that it refers to."""
        keys = [
            entry(table, True),
            *(entry(each, False) for each in parents if table == fact),
        ]
        return tables[table].selectExpr(
            f"stack({len(keys)}, {', '.join(keys)}) AS ({layout})"
        )

    problem = F.expr(
        "CASE WHEN NOT _complete THEN 'null_key' WHEN _rows > 1 THEN 'duplicate'"
        " WHEN _rows = 0 THEN 'missing' END"
    )
    return (
        union_all(map(entries, primary_keys))
        .filter("_held OR _complete")
        .groupBy("table_name", "_complete", *columns)
        .agg(F.expr("count_if(_held) AS _rows"), F.expr("count_if(NOT _held) AS _uses"))
        .select(
            "table_name",
            F.to_json(F.struct(*columns), _EXACT_TIMES).alias("key"),
            problem.alias(PROBLEM),
            F.expr("if(_rows = 0, _uses, _rows)").alias(ROW_COUNT),
        )
        .filter(F.isnotnull(PROBLEM))
    )


def find_interval_mismatches(
    fact: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """The versions and ends that the fact has more often (``surplus`` above 0) or less often.

    Every row enters a count and a 128-bit checksum of its bucket. Only the buckets in which the
    tables differ are then shuffled, to be compared row by row.
    """
    interval = [*spec.version_identity, spec.valid_to]
    in_fact = fact.select(*interval, F.lit(1).alias("surplus"))
    in_history = history.select(*interval, F.lit(-1).alias("surplus"))
    both = in_fact.union(in_history).withColumn(
        "_bucket", F.pmod(F.hash(*spec.key), _BUCKETS)
    )
    sums = F.array(
        *(F.sum(F.col("surplus") * term) for term in _checksum_terms(interval))
    )
    buckets = both.groupBy("_bucket").agg(sums.alias("_sums"))
    uneven = buckets.filter(F.exists("_sums", lambda total: total != 0)).select(
        "_bucket"
    )
    suspects = both.join(F.broadcast(uneven), "_bucket", "left_semi")
    balance = suspects.groupBy(interval).agg(F.sum("surplus").alias("surplus"))
    return balance.filter("surplus != 0")


def _checksum_terms(columns: Sequence[str]) -> list[Column]:
    """What a row adds to a checksum: 1, and its hashes in halves so that no sum overflows."""
    # A hash skips nulls, and would not tell which of the columns they are in.
    values = [*columns, *map(F.isnull, columns)]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in _CHECKSUM_SEEDS]
    halves = [
        F.shiftright(F.shiftleft(each, skip), 32) for each in hashes for skip in (0, 32)
    ]
    return [F.lit(1), *halves]
