"""Upsert-only tables whose write cost scales with the number of changed rows rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardledger.sources.tables import MAX_LOADS, Table


class KeyedTable:
    """A table written only through `Table.upsert`, with a fixed set of key columns.

    Small loads are compacted once there are more than `compact_after` loads. The base load is rewritten only
    when the accumulated changes reach its size.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], compact_after: int = MAX_LOADS
    ):
        self._table = table
        self._keys = keys
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._table.exists()

    def put(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows atomically. As with `Table.append`, replaying a `batch_id` leaves the data unchanged."""
        self._table.upsert(df, self._keys, batch_id, self._compact_after)

    def read(self) -> DataFrame:
        """Return the most recently written rows for each key."""
        return self._table.read()
