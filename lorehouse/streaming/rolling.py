"""A stored table that takes a batch at a time without being rewritten for each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lorehouse.sources.store import TableStore


@dataclass(frozen=True)
class IncrementalTable:
    """A table whose content is `combine` applied to all rows ever added.

    Each batch is stored as a new part, together with the newest parts if those are of similar size.
    That leaves a logarithmic number of parts and rewrites each row a logarithmic number of times.
    `combine` must give the same result when it is applied to some of the rows first.
    """

    store: TableStore
    name: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def read(self) -> DataFrame:
        """The table's current rows."""
        return self.combine(self.store.read(self.name))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch, wholly or not at all, unless it was added before."""
        before = self.store.current(self.name)
        if before and before.notes["batch_id"] == batch_id:
            # A stream commits its state only for a batch that has been read to its end.
            rows.write.format("noop").mode("append").save()
            return
        parts = before.parts if before else {}
        folded = _select_parts_to_compact(parts)
        if folded:
            rows = rows.unionByName(self.store.read(replace(before, parts=folded)))
        draft = self.store.draft(self.name, self.combine(rows))
        kept = {part: size for part, size in parts.items() if part not in folded}
        self.store.publish(replace(draft, parts=kept | draft.parts), batch_id=batch_id)


def _select_parts_to_compact(parts: dict[str, int]) -> dict[str, int]:
    """The newest parts, back to the first that is more than twice as large as they are together."""
    chosen: dict[str, int] = {}
    for part in sorted(parts, reverse=True):
        if chosen and parts[part] > 2 * sum(chosen.values()):
            break
        chosen[part] = parts[part]
    return chosen if len(chosen) > 1 else {}
