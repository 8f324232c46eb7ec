"""Delete chosen rows together with all rows that depend on them, as a cascading delete does."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.purge import cascade_closure
from tablecare.operators.references import Reference
from tablecare.session import materialize


def _in_order(names: list[str], references: list[Reference]) -> list[list[str]]:
    """The tables, parents first; those that depend on each other in a circle stand together."""
    below = {n: set(cascade_closure([n], [(r.table, r.parent) for r in references])) for n in names}
    groups, left = [], list(names)
    while left:
        first = next(n for n in left if all(n not in below[u] or u in below[n] for u in left))
        groups.append([u for u in left if u in below[first] and first in below[u]])
        left = [u for u in left if u not in groups[-1]]
    return groups


class _Deletion:
    """The ids that go, by table, while the references are followed."""

    def __init__(self, tables: dict, references: list[Reference], protected: dict):
        self.tables, self.references, self.protected = tables, references, protected
        self.ids = {name: df.columns[0] for name, df in tables.items()}
        self.gone: dict[str, DataFrame] = {}

    def _rows(self, name: str, *columns: str) -> DataFrame:
        return self.tables[name].select(F.col(self.ids[name]).alias("row_id"), *columns)

    def _lost(self, ref: Reference, fresh: DataFrame) -> DataFrame:
        """The values of the parent's key that no row holds any more, now that the ``fresh`` ones went too."""
        if ref.key == self.ids[ref.parent]:
            return fresh.select(F.col("row_id").alias(ref.column))
        rows = self._rows(ref.parent, F.col(ref.key).alias(ref.column))
        left = rows.join(self.gone[ref.parent], "row_id", "left_anti")
        return rows.join(fresh, "row_id", "left_semi").select(ref.column).distinct().join(left, ref.column, "left_anti")

    def _follow(self, name: str, fresh: dict[str, DataFrame]) -> DataFrame | None:
        """Rows of a table, not gone yet, that refer to what the ``fresh`` rows took with them."""
        found = [self._rows(name, r.column).join(self._lost(r, fresh[r.parent]), r.column, "left_semi").select("row_id")
                 for r in self.references if r.table == name and r.parent in fresh]
        return reduce(DataFrame.unionByName, found) if found else None

    def _take(self, name: str, rows: DataFrame | None) -> DataFrame | None:
        """Add ``rows`` to those that go; what is new among them, or None if nothing is."""
        if rows is None:
            return None
        rows = rows.filter(~F.col("row_id").isin(list(self.protected.get(name, ())))).distinct()
        if name in self.gone:
            rows = rows.join(self.gone[name], "row_id", "left_anti")
        rows = materialize(rows, "deleted")
        if rows.isEmpty():
            return None
        self.gone[name] = self.gone[name].unionByName(rows) if name in self.gone else rows
        return rows

    def run(self, chosen: dict[str, DataFrame]) -> dict[str, DataFrame]:
        for group in _in_order(list(self.tables), self.references):
            before = dict(self.gone)
            fresh = {}
            for name in group:
                named = self._rows(name).join(chosen[name], "row_id", "left_semi") if name in chosen else None
                rows = [r for r in (named, self._follow(name, before)) if r is not None]
                fresh[name] = self._take(name, reduce(DataFrame.unionByName, rows) if rows else None)
            circle = any(r.table in group and r.parent in group for r in self.references)
            while circle and (fresh := {n: rows for n, rows in fresh.items() if rows is not None}):
                fresh = {name: self._take(name, self._follow(name, fresh)) for name in group}
        return self.gone


def dependent_rows(tables: dict, references: list[Reference], chosen: dict[str, DataFrame], protected: dict | None = None) -> dict[str, DataFrame]:
    """``row_id`` of every row that goes when the ``chosen`` rows are deleted, by table; tables that lose none are left out.

    A row's id is the value in its table's first column, which must be unique
    and not null; ``chosen`` gives such ids in a column ``row_id``.  A row goes
    if it is chosen, or if a value it refers to was held by some row before and
    is held by none afterwards.  References are followed through any number of
    tables and in circles until nothing changes.  Rows whose id ``protected``
    lists for their table never go.  NULL refers to nothing, and a reference
    that had no target from the start takes no row along.

    Tables are worked off from parents to children, so each is read once per
    reference; only tables in a circle are looked at again, for the rows that
    went in the step before.
    """
    return _Deletion(tables, references, protected or {}).run(chosen)


def without_rows(tables: dict, gone: dict[str, DataFrame]) -> dict:
    """``tables`` without the rows whose ids ``gone`` holds; a table that it does not name stays as it is."""
    return {name: df.join(gone[name].select(F.col("row_id").alias(df.columns[0])), df.columns[0], "left_anti").select(df.columns)
            if name in gone else df for name, df in tables.items()}
