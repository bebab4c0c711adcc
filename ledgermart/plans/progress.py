"""Checkpoints that track which raw-layer offsets the derived tables have processed."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from ledgermart.runtime.journal import Journal
from ledgermart.staging.rejects import REJECT_CHECKS
from ledgermart.warehouse import (
    DIMENSION_TABLES,
    FACT_TABLE,
    MART_FEEDS,
    STAGING_TABLES,
    Warehouse,
)

# Maps each raw table to a write sequence number; 0 if the table exists only as a source export.
FeedOffsets = dict[str, int]


class Flow(NamedTuple):
    """Tables that are loaded together from a set of feeds. Flows share no output tables, so they can run concurrently."""

    name: str
    feeds: tuple[str, ...]
    tables: tuple[str, ...]


EVENTS_FLOW = Flow(
    "events",
    ("raw_app_events",),
    ("stg_app_events", "unique_app_events", "unidentified_messages"),
)
STAR_FLOW = Flow(
    "star",
    MART_FEEDS,
    (
        *(name for name in STAGING_TABLES if name not in EVENTS_FLOW.tables),
        *DIMENSION_TABLES,
        FACT_TABLE,
    ),
)
REJECTS_FLOW = Flow("rejects", tuple(REJECT_CHECKS), ("rejected_values",))
FLOWS = (STAR_FLOW, EVENTS_FLOW, REJECTS_FLOW)


class Progress(NamedTuple):
    """A flow's checkpoint: the committed offsets (``reached``) and the target offsets of any pending load (``goal``).

    ``reached`` is None if the tables were built with malformed loads quarantined.
    """

    reached: FeedOffsets | None
    goal: FeedOffsets | None = None


def get_latest_offsets(warehouse: Warehouse, feeds: Iterable[str]) -> FeedOffsets:
    """Return the latest offset of each of the given raw tables."""
    return {
        name: write.number if (write := warehouse.table(name).last_write()) else 0
        for name in feeds
    }


def pin_to_offsets(warehouse: Warehouse, offsets: FeedOffsets) -> Warehouse:
    """Return a warehouse view that reads the raw tables as of ``offsets``, ignoring later writes."""
    return warehouse.using(
        **{
            name: warehouse.table(name).read(up_to=offset)
            for name, offset in offsets.items()
            if offset
        }
    )


def record_progress(warehouse: Warehouse, flow: Flow, progress: Progress) -> None:
    """Write a flow's checkpoint, which stays valid until one of its tables or feeds is overwritten."""
    _journal(warehouse, flow).append(
        {"progress": progress, "snapshots": _get_snapshot_versions(warehouse, flow)}
    )


def read_progress(warehouse: Warehouse, flow: Flow) -> Progress | None:
    """Return a flow's checkpoint, or None if its tables were never built together or any has since been overwritten."""
    entry = _journal(warehouse, flow).latest()
    return (
        Progress(*entry["progress"])
        if entry and entry["snapshots"] == _get_snapshot_versions(warehouse, flow)
        else None
    )


def _journal(warehouse: Warehouse, flow: Flow) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.target}/_loads/{flow.name}")


def _get_snapshot_versions(warehouse: Warehouse, flow: Flow) -> dict[str, int]:
    """Return the version of each table's last overwrite. A source export counts as its raw table's first write."""
    writes = {
        name: warehouse.table(name).last_write() for name in (*flow.feeds, *flow.tables)
    }
    return {
        name: write.snapshot if write else int(name in flow.feeds)
        for name, write in writes.items()
    }
