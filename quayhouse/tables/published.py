"""The published state of a merge-on-read table, stored in its catalog properties."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Published:
    """The state visible to readers: a base, its pending batches and numbered delete commits."""

    base_suffix: str
    changes_suffix: str
    folded_through: int | None
    last_batch: int | None
    deletes: int = 0
    folded_deletes: int = 0

    @classmethod
    def parse(cls, properties: Mapping[str, str]) -> "Published":
        """Parse the state from string-valued table properties."""
        numeric_fields = {
            name: None if properties[name] == "None" else int(properties[name])
            for name in ("folded_through", "last_batch", "deletes", "folded_deletes")
            if name in properties
        }
        return cls(
            properties["base_suffix"], properties["changes_suffix"], **numeric_fields
        )

    @property
    def parts(self) -> tuple[str, str, str]:
        """The name suffixes of the base, changes and deletes tables."""
        return (
            f"__base_{self.base_suffix}",
            f"__changes_{self.changes_suffix}",
            f"__deletes_{self.changes_suffix}",
        )

    def shows(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is at or below the high-water mark."""
        return self.last_batch is not None and batch_id <= self.last_batch

    def has_folded(self, batch_id: int) -> bool:
        """Return whether the batch has been compacted into the base."""
        return self.folded_through is not None and batch_id <= self.folded_through

    def is_pending(self, batch_id: int) -> bool:
        """Return whether the batch is published but not yet compacted."""
        return self.shows(batch_id) and not self.has_folded(batch_id)
