"""Merge-on-read tables with one row per key, where merge cost depends only on the size of the incoming batch.

A merge appends its rows to ``<name>_changes``, and readers combine those with ``<name>_base``. Once the changes
exceed a set fraction of the base they are compacted into it, which keeps rewrite cost proportional to the data
ingested. The caller is responsible for committing the store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reviewmart.operators.joins import fits_broadcast
from reviewmart.operators.membership import filter_matching_keys
from reviewmart.schemas import quoted
from reviewmart.sources.store import Layout, TableStore

COMPACTION_RATIO = 0.5
LEAST_FOLD_BYTES = 1 << 20


@dataclass(frozen=True)
class MergedTable:
    """The definition of a merge-on-read table.

    :ivar keys: the key columns, which must not be null.
    :ivar combine: the aggregate that merges a non-key column across rows with the same key. It must be
        commutative and associative.
    """

    name: str
    keys: Sequence[str]
    combine: Callable[[str], Column] = F.sum
    layout: Layout = Layout()

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def is_in(self, store: TableStore) -> bool:
        """Return whether the table exists in ``store``."""
        return self._base in store

    def replace(self, store: TableStore, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        store.replace(self._base, df, self.layout)
        store.forget(self._changes)

    def merge(self, store: TableStore, changes: DataFrame) -> None:
        """Merge in ``changes``, which must have one row per key. The first merge creates the table."""
        if not self.is_in(store):
            self.replace(store, changes)
            return
        store.append(
            self._changes,
            changes.selectExpr(*map(quoted, store.read(self._base).columns)),
            self.layout,
        )
        if store.size(self._changes) > max(
            LEAST_FOLD_BYTES, COMPACTION_RATIO * store.size(self._base)
        ):
            self.replace(store, self.read(store))

    def read(self, store: TableStore) -> DataFrame:
        """Return the current rows. Unchanged rows are not shuffled as long as the changed keys can be broadcast."""
        base = store.read(self._base)
        changes = store.read_if_written(self._changes)
        keys = list(self.keys)
        if changes is None:
            return base
        if fits_broadcast(base) or not fits_broadcast(changes.select(keys)):
            return self._combined(base.unionByName(changes))
        changed_keys = broadcast(changes.select(keys))
        combined = self._combined(
            changes.unionByName(base.join(changed_keys, keys, "left_semi"))
        )
        return combined.unionByName(base.join(changed_keys, keys, "left_anti"))

    def read_matching(self, store: TableStore, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct keys. Skips most data if the layout sorts by the first key."""
        base = store.read(self._base)
        changes = store.read_if_written(self._changes)
        return self._combined(
            filter_matching_keys(
                base if changes is None else base.unionByName(changes),
                keys_df,
                self.keys,
            )
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        aggregates = [
            self.combine(name).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return (
            df.groupBy(*self.keys).agg(*aggregates).selectExpr(*map(quoted, df.columns))
        )
