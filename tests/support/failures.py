"""Storage fault injection for tests."""

from __future__ import annotations

from changelake.store.versioned import VersionedTable


class StorageFailure(OSError):
    pass


def inject_commit_failure(table: VersionedTable) -> VersionedTable:
    """Patch the table so that it writes its data files but fails to commit them."""

    def fail_commit(version):
        raise StorageFailure(f"could not publish {version.folder}")

    table.complete = fail_commit
    return table
