"""Limit document size by archiving old history entries to cold tables."""

from datetime import datetime

from floorstream.operators.stored import (
    KINDS,
    DocumentKind,
    expired_entries,
    drop_expired_entries,
)
from floorstream.storage.store import Table, TableStore


def document_table(kind: DocumentKind) -> Table:
    """Return the table definition for full documents in their original schema."""
    return Table(f"{kind.name}_documents", kind.schema)


def cold_table(kind: DocumentKind) -> Table:
    """Return the table definition for expired entries and their original history indexes."""
    columns = f"{kind.key} string, entry_index int, entry {kind.entry_type}"
    return Table(f"cold_{kind.name}_history", columns)


def expire_history(store: TableStore, cutoff: datetime) -> None:
    """Move entries older than the cutoff from all documents to the cold tables.

    Entries are archived and removed in one commit, so a failure cannot lose or duplicate them.
    Tables with no expired entries are not rewritten.
    """
    with store.transaction() as txn:
        for kind in KINDS:
            documents = txn.read(document_table(kind))
            expired_df = expired_entries(documents, kind, cutoff)
            if not expired_df.isEmpty():
                txn.append(cold_table(kind), expired_df)
                txn.replace(
                    document_table(kind), drop_expired_entries(documents, kind, cutoff)
                )
