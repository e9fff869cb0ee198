"""Metadata for a versioned table: its definition, its snapshots and the data folders each snapshot references."""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence, Set
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Snapshot:
    """A committed table state. ``properties`` are inherited from the previous snapshot and updated by the commit."""

    id: int
    committed_at: datetime
    operation: str
    properties: Mapping[str, object]


@dataclass(frozen=True)
class Change:
    """A pending snapshot: the folders to add and remove, and the properties to set."""

    operation: str
    add: Sequence[str] = ()
    remove: Callable[[str], bool] = lambda folder: False
    properties: Mapping[str, object] = field(default_factory=dict)
    committed_at: datetime | None = None


@dataclass(frozen=True)
class SnapshotRange:
    """The snapshots that reference a folder, from ``added`` (inclusive) to ``removed`` (exclusive)."""

    folder: str
    added: int
    removed: int | None = None

    def covers(self, snapshot_id: int) -> bool:
        return self.added <= snapshot_id and (
            self.removed is None or snapshot_id < self.removed
        )


@dataclass(frozen=True)
class Manifest:
    """All of a table's metadata. Each commit publishes a new manifest with the next ``version``."""

    version: int
    schema: dict
    partition_by: list[str]
    options: dict
    snapshots: list[Snapshot] = field(default_factory=list)
    spans: list[SnapshotRange] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        data = json.loads(text)
        snapshots = [
            Snapshot(
                **{
                    **entry,
                    "committed_at": datetime.fromisoformat(entry["committed_at"]),
                }
            )
            for entry in data["snapshots"]
        ]
        return cls(
            **{
                **data,
                "snapshots": snapshots,
                "spans": [SnapshotRange(**span) for span in data["spans"]],
            }
        )

    def after(self, change: Change) -> "Manifest":
        """Return a copy with ``change`` applied as a new snapshot."""
        previous = self.snapshots[-1] if self.snapshots else None
        snapshot = Snapshot(
            id=previous.id + 1 if previous else 1,
            committed_at=change.committed_at or utc_now(),
            operation=change.operation,
            properties={
                **(previous.properties if previous else {}),
                **change.properties,
            },
        )
        spans = [
            (
                replace(span, removed=snapshot.id)
                if span.removed is None and change.remove(span.folder)
                else span
            )
            for span in self.spans
        ]
        spans += [SnapshotRange(folder, snapshot.id) for folder in change.add]
        return replace(self, snapshots=[*self.snapshots, snapshot], spans=spans)

    def keeping(self, snapshot_ids: Set[int]) -> "Manifest":
        """Return a copy with only the given snapshots and their folders. The latest snapshot must be included."""
        snapshots = [
            snapshot for snapshot in self.snapshots if snapshot.id in snapshot_ids
        ]
        ids = sorted(snapshot_ids)
        spans = [
            span
            for span in self.spans
            if span.covers(ids[bisect_left(ids, span.added)])
        ]
        return replace(self, snapshots=snapshots, spans=spans)

    def substituting(
        self, old_folders: Collection[str], new_folders: Collection[str]
    ) -> "Manifest":
        """Return a copy in which every snapshot references ``new_folders`` instead of ``old_folders``."""
        retained = [span for span in self.spans if span.folder not in old_folders]
        return replace(
            self,
            spans=[
                SnapshotRange(folder, self.snapshots[0].id) for folder in new_folders
            ]
            + retained,
        )
