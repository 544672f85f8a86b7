"""Track a table's version folders. Each write adds a numbered manifest, so readers need not list past versions."""

import json
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

from rosterlake.sources.files import Folder, OwnedFolder

VERSION_COLUMN = "table_version"

# Version kinds: full snapshot, appended rows, compacted appends, upserted rows and immutable rows.
FULL = "full"
ADDED = "added"
MERGED = "merged"
CHANGES = "changes"
SETTLED = "settled"

_VERSION_NAME_PATTERN = re.compile(rf"{VERSION_COLUMN}=(\d+)-([a-z]+)(?:-(\w+))?")

_written_by_this_run: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class Version:
    """A version folder of a table. ``writes`` is the number of writes whose rows it contains."""

    table: Folder = field(compare=False)
    number: int
    kind: str
    label: str | None = None
    writes: int = field(default=1, compare=False)

    @property
    def name(self) -> str:
        """The name of the folder."""
        return "-".join(
            filter(None, [f"{VERSION_COLUMN}={self.number:08d}", self.kind, self.label])
        )

    @property
    def folder(self) -> Folder:
        """The location of the committed data."""
        return self.table / self.name

    @property
    def draft(self) -> Folder:
        """The write location. Appends are staged in a hidden folder so streams do not see them before commit."""
        return self.table / f".{self.name}" if self.kind == ADDED else self.folder

    def is_complete(self) -> bool:
        """Return whether all files are in place. Object stores rename by copying, then deleting the staging folder."""
        return (self.folder / "_SUCCESS").exists() and not (
            self.kind == ADDED and self.draft.exists()
        )

    def discard_if_own(self) -> bool:
        """Delete the folder if the current run wrote it, and return whether it was deleted."""
        if owned_folder := _written_by_this_run.pop(self.folder.path, None):
            owned_folder.discard()
        return owned_folder is not None


class VersionLog:
    """Commit log for the table in ``folder``: its manifests, used labels and streaming start point."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._feed = folder / "_followed_from"

    def current(self) -> list[Version]:
        """Return the table's active versions from the latest manifest whose write completed."""
        if not (latest_number := self._manifest_count()):
            return self._without_manifest()
        manifests = (
            self._read(self._manifest(number)) for number in range(latest_number, 0, -1)
        )
        return next(
            (versions for versions in manifests if versions[-1].is_complete()), []
        )

    def labelled(self, label: str) -> Version | None:
        """Return the version committed with ``label``, even if it has since been compacted or has expired."""
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label holds only letters, digits and underscores, not {label!r}"
            )
        versions = (
            self._read(label_file)
            if (label_file := self._label_note(label)).exists()
            else self.current()
        )
        return next((version for version in versions if version.label == label), None)

    def new_version(self, kind: str, label: str | None, writes: int) -> Version:
        """Allocate the next version, skipping folders left behind by failed attempts."""
        current = self.current()
        if current and not self._manifest(1).exists():
            self._write(self._manifest(1), current)
        next_number = max((version.number for version in current), default=0) + 1
        candidates = (
            Version(self._folder, number, kind, label, writes)
            for number in count(next_number)
        )
        version = next(
            version
            for version in candidates
            if not (version.folder.exists() or version.draft.exists())
        )
        _written_by_this_run[version.folder.path] = OwnedFolder(
            self._folder, version.name
        )
        return version

    def commit(self, versions: list[Version]) -> None:
        """Commit ``versions`` as the current table state. The last entry must be the newly written version."""
        for removed in set(self.current()) - set(versions):
            if (
                removed.label
                and not (label_file := self._label_note(removed.label)).exists()
            ):
                self._write(label_file, [removed])
        self._write(self._manifest(self._manifest_count() + 1), versions)
        if versions[-1].kind == ADDED:
            # A single rename publishes the rows to both batch and streaming readers.
            versions[-1].draft.move_to(versions[-1].folder)

    def follow(self, file_path: Column) -> Column:
        """Return a file predicate for streams: the snapshot recorded on the first call, plus all later appends."""
        if not self._feed.exists():
            self._write(self._feed, self.current())
        initial_versions = self._read(self._feed)
        stored = self._stored()
        name = substring_index(substring_index(file_path, "/", -2), "/", 1)
        is_later = (
            name >= f"{VERSION_COLUMN}={self._after(initial_versions):08d}"
        ) & ~name.endswith(f"-{MERGED}")
        incomplete = [
            version.name
            for version in stored
            if not (version.folder / "_SUCCESS").exists()
        ]
        return (
            name.isin([version.name for version in initial_versions]) | is_later
        ) & ~name.isin(incomplete)

    def builds(self) -> list[Version]:
        """Return the completed full versions still in storage, oldest first."""
        return [
            version
            for version in self._stored()
            if version.kind == FULL and version.is_complete()
        ]

    def expired(self, keep_builds: int = 1) -> list[Version]:
        """Return stored versions unused by the table or streams, excluding the latest ``keep_builds`` full versions."""
        current = self.current()
        history = [
            version
            for version in self._stored()
            if version.number < self._after(current)
        ]
        retained = {
            *current,
            *[version for version in self.builds() if version in history][
                -keep_builds:
            ],
        }
        if self._feed.exists():
            initial = self._read(self._feed)
            retained |= {
                *initial,
                *(
                    v
                    for v in history
                    if v.number >= self._after(initial) and v.kind != MERGED
                ),
            }
        return [version for version in history if version not in retained]

    @staticmethod
    def _after(versions: list[Version]) -> int:
        return versions[-1].number + 1 if versions else 0

    def _stored(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Version(self._folder, int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _without_manifest(self) -> list[Version]:
        """Infer the active versions when no manifest exists: the latest full version and all later ones."""
        completed = [version for version in self._stored() if version.is_complete()]
        start = max(
            (index for index, version in enumerate(completed) if version.kind == FULL),
            default=0,
        )
        return completed[start:]

    def _manifest(self, number: int) -> Folder:
        return self._folder / f"_manifests/{number:08d}.json"

    def _label_note(self, label: str) -> Folder:
        return self._folder / f"_labels/{label}.json"

    def _manifest_count(self) -> int:
        """Count manifests using exponential search, which relies on them being numbered without gaps."""
        upper = next(
            2**power for power in count() if not self._manifest(2**power).exists()
        )
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._manifest(n).exists(),
            )
            - 1
        )

    def _read(self, file: Folder) -> list[Version]:
        return [
            Version(self._folder, *entry) for entry in json.loads(file.read_bytes())
        ]

    def _write(self, file: Folder, versions: list[Version]) -> None:
        file.write_bytes(
            json.dumps(
                [[v.number, v.kind, v.label, v.writes] for v in versions]
            ).encode()
        )
