"""Build a star schema from any flat table and validate its key constraints."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from histmart.errors import ConstraintError
from histmart.operators.constraints import find_star_schema_violations
from histmart.operators.dimensions import (
    Dimensions,
    build_dimensions,
    build_new_members,
    members_by_lookup,
    members_of,
)
from histmart.operators.facts import build_fact
from histmart.runtime import new_scratch_path, run_concurrently
from histmart.sources.store import Draft, Partition, Release, TableStore
from histmart.spec import Lookup, StarSpec

_EXAMPLES_SHOWN = 5


def load_star(
    df: DataFrame, store: TableStore, star: StarSpec, fact_table: str
) -> None:
    """Create or replace the lookups and ``fact_table``, failing on any key constraint violation."""
    with store.publish() as draft:
        write_star(draft, df, star, fact_table)
        require_no_violations(
            key_violations(draft, fact_table, star, primary_keys(star, fact_table)),
            "broken keys",
        )


def write_star(
    draft: Draft,
    df: DataFrame,
    star: StarSpec,
    fact_table: str,
    partition: Partition = None,
) -> None:
    """Create or replace the lookups from the values in ``df``, and then ``fact_table``."""
    write_lookups(draft, df, star.lookups)
    lookups = read_lookups(draft, star.lookups)
    draft.replace(fact_table, build_fact(df, lookups, star, unique=True), partition)


def write_lookups(draft: Draft, df: DataFrame, lookups: Sequence[Lookup]) -> None:
    """Create or replace one table per lookup from the values in ``df``."""
    dimensions = build_dimensions(df, lookups).items()
    run_concurrently(
        draft.spark,
        *(
            partial(draft.replace, lookup.table, members)
            for lookup, members in dimensions
        ),
    )


def extend_lookups(
    draft: Draft, df: DataFrame, lookups: Sequence[Lookup]
) -> Dimensions:
    """Append the values in ``df`` that are missing from the lookups, and return the new members.

    Existing members are not modified, so the fact table's foreign keys stay valid.
    """
    incoming_members = draft.stage(members_by_lookup(df, lookups))

    def append_new_members(lookup: Lookup) -> DataFrame:
        new_members = build_new_members(
            members_of(incoming_members, lookup), draft.read(lookup.table), lookup
        )
        return draft.append(lookup.table, new_members)

    added = run_concurrently(
        draft.spark, *(partial(append_new_members, lookup) for lookup in lookups)
    )
    return dict(zip(lookups, added, strict=True))


def read_lookups(release: Release, lookups: Iterable[Lookup]) -> Dimensions:
    """Read the stored table for each lookup."""
    return {lookup: release.read(lookup.table) for lookup in lookups}


def primary_keys(star: StarSpec, fact_table: str) -> dict[str, Sequence[str]]:
    """Return the primary key columns of each lookup table and of ``fact_table``."""
    return {lookup.table: (lookup.id_column,) for lookup in star.lookups} | {
        fact_table: star.fact_key
    }


def get_referenced_tables(
    fact_table: str, star: StarSpec, keys: Mapping[str, Sequence[str]]
) -> list[str]:
    """Return the other tables whose primary key columns all appear in the fact table."""
    columns = set(star.fact_columns)
    return [
        table
        for table, key in keys.items()
        if table != fact_table and columns.issuperset(key)
    ]


def key_violations(
    release: Release,
    fact_table: str,
    star: StarSpec,
    keys: Mapping[str, Sequence[str]],
    fact_rows: DataFrame | None = None,
) -> DataFrame:
    """Return violations of the stored tables' primary ``keys`` and the fact table's foreign keys.

    Pass ``fact_rows`` to check only that subset of the fact table.
    """
    tables = {table: release.read(table) for table in keys if table != fact_table}
    tables[fact_table] = release.read(fact_table) if fact_rows is None else fact_rows
    return find_star_schema_violations(
        tables, keys, fact_table, get_referenced_tables(fact_table, star, keys)
    )


def require_no_violations(violations: DataFrame, description: str) -> None:
    """Raise ``ConstraintError`` on any ``violations``, writing them all to the shared folder."""
    # With no violations, take() would scan the partitions in several progressively larger jobs.
    if (
        sample_rows := violations.orderBy(violations.columns)
        .limit(_EXAMPLES_SHOWN)
        .collect()
    ):
        spark = violations.sparkSession
        examples = [row.asDict() for row in sample_rows]
        path = new_scratch_path(spark, "findings")
        violations.write.parquet(path)
        count = spark.read.parquet(path).count()
        raise ConstraintError(
            f"{description}: {count} listed in {path}, such as {examples}", path
        )
