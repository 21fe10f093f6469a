"""A log of numbered, named table versions that are committed atomically.

A version is a small manifest. It is published by renaming its folder to the next free number, so
only one of several concurrent writers can commit that number. This relies on atomic folder
renames, as provided by HDFS, ADLS and POSIX file systems.
"""

import hashlib
from typing import Any

from tillbook.sources.storage import Folder, OwnFolder

Manifest = dict[str, Any]

_MANIFEST = "snapshot.json"


class VersionLog:
    """The versions published under `root`. Every manifest has a 1-based `number` and a `name`."""

    def __init__(self, root: Folder):
        self._published = root.child("snapshots")
        self._by_name = root.child("names")

    def all(self) -> list[Manifest]:
        """Return all manifests, oldest first."""
        return [self._read(entry) for entry in self._published.names()]

    def latest(self) -> Manifest | None:
        """Return the latest manifest, or None if the log is empty."""
        entries = self._published.names()
        return self._read(entries[-1]) if entries else None

    def numbered(self, version: int) -> Manifest:
        """Return the manifest for `version`, which must exist."""
        return self._read(_entry(version))

    def named(self, name: str) -> Manifest | None:
        """Return the manifest published under `name`, or None. Reads at most two manifests."""
        latest = self.latest()
        if latest and latest["name"] == name:
            return latest
        entries = self._name_folder(name).names()
        return self._read(entries[0]) if entries else None

    def publish(self, manifest: Manifest, staging_dir: OwnFolder) -> bool:
        """Commit a version. Returns False if another writer has taken its number."""
        # Index the previous version's name first, so a crash cannot leave a gap in the index.
        if manifest["number"] > 1:
            previous = _entry(manifest["number"] - 1)
            self._name_folder(self._read(previous)["name"]).child(previous).create()
        self._published.create()
        entry = _entry(manifest["number"])
        temp_dir = staging_dir.new_child("claim")
        temp_dir.write_json(_MANIFEST, manifest)
        # Renaming onto an existing folder varies by file system, but none overwrites its files.
        if not self._published.has(entry):
            temp_dir.rename_to(self._published.child(entry))
        return self._read(entry) == manifest

    def _name_folder(self, name: str) -> Folder:
        return self._by_name.child(hashlib.sha256(name.encode()).hexdigest())

    def _read(self, entry: str) -> Manifest:
        return self._published.child(entry).read_json(_MANIFEST)


def _entry(version: int) -> str:
    return f"{version:010d}"
