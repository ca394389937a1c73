"""A source-independent collection of the claims tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame

from claimloom import schema
from claimloom.functions.values import parse_field
from claimloom.schema import Table


class Tables:
    """One DataFrame per table, each loaded lazily on first use.

    Jobs accept this collection so they run unchanged on a warehouse, a folder or in-memory data.
    """

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open_table = cache(load_table)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Tables:
        """Build a collection from DataFrames keyed by table name. Unused tables may be omitted."""
        return cls(lambda table: dfs[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    def around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the keys. A warehouse prunes partitions."""
        return self[table]

    def version(self, *tables: Table) -> int | None:
        """Return a version that changes with any of the tables, or ``None`` if unversioned."""
        return None

    def replace(self, **dfs: DataFrame) -> Tables:
        """Return a copy of the collection with the named tables replaced."""
        return Tables(
            lambda table: dfs[table.name] if table.name in dfs else self[table]
        )

    def create_views(self, tables: Iterable[Table] = schema.TABLES.values()) -> None:
        """Register the tables as temporary views under their names, for ``spark.sql``."""
        for table in tables:
            self[table].createOrReplaceTempView(table.name)

    @property
    def payers(self) -> DataFrame:
        return self[schema.PAYERS]

    @property
    def drugs(self) -> DataFrame:
        return self[schema.DRUGS]

    @property
    def prescribers(self) -> DataFrame:
        return self[schema.PRESCRIBERS]

    @property
    def patients(self) -> DataFrame:
        return self[schema.PATIENTS]

    @property
    def claims(self) -> DataFrame:
        return self[schema.CLAIMS]

    @property
    def dispensing_events(self) -> DataFrame:
        return self[schema.DISPENSING_EVENTS]

    @property
    def audit_log(self) -> DataFrame:
        return self[schema.AUDIT_LOG]


def cast_to_stored_types(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast a raw file's columns to their stored types without cleaning them.

    No rows are dropped. Missing, unparseable and oversized values become null.
    """
    return raw_df.withColumns(
        {field.name: parse_field(field) for field in table.file_fields}
    )


def cast_raw_tables(raw_tables: Tables) -> Tables:
    """Cast every raw table to its stored types; see :func:`cast_to_stored_types`."""
    return Tables(lambda table: cast_to_stored_types(raw_tables[table], table))
