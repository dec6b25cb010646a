"""Atomic, idempotent commits that make batch retries and reruns safe.

Spark writes a batch to a hidden staging folder, and one rename to `commit=<number>_<label>`
publishes it. The label identifies the batch, so an already committed batch can be skipped. Nothing
is ever overwritten. A folder supports one writer at a time and, like streaming checkpoints,
requires a file system with atomic renames.
"""

import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from tickloom.sources.folders import Folder

# Keep a superseded version for this many writes, including its replacement, so readers can finish.
_RETAINED_COMMITS = 12
# Written to a commit before the next one is published. While absent, the cached listing is valid.
_FOLLOWED_MARKER = "_followed"


class CommitLog:
    """Track a folder's commits. The listing is cached until another writer commits."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._names: dict[str, str] = {}
        self._own_versions: dict[str, str] = {}
        self._replaced: deque[dict[str, str]] = deque()

    def by_label(self) -> dict[str, str]:
        """Return a mapping from commit label to folder name, oldest first."""
        latest_folder = self._names and self.folder / next(
            reversed(self._names.values())
        )
        if (
            not latest_folder
            or not latest_folder.exists()
            or (latest_folder / _FOLLOWED_MARKER).exists()
        ):
            self._names = {
                name.partition("_")[2]: name for name in self.folder.find("commit=*")
            }
        return self._names

    def newest(self) -> str | None:
        return next(reversed(self.by_label().values()), None)

    def next_number(self) -> int:
        latest_commit = self.newest()
        return (
            int(re.match(r"commit=(\d+)", latest_commit)[1]) + 1 if latest_commit else 0
        )

    @contextmanager
    def adding(self, label: str) -> Iterator[Folder]:
        """Yield a hidden staging folder, and publish it as the next commit on success."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label has only letters, digits, '_', '.' and '-': {label!r}"
            )
        latest_commit = self.newest()
        new_commit = f"commit={self.next_number():010}_{label}"
        staging_folder = self.folder / f"_attempt-{uuid.uuid4().hex}"
        try:
            yield staging_folder
            if self.newest() != latest_commit:
                raise OSError(
                    f"another job wrote to {self.folder.path} at the same time"
                )
            if latest_commit:
                (self.folder / f"{latest_commit}/{_FOLLOWED_MARKER}").create()
            staging_folder.rename_to(self.folder / new_commit)
        except Exception:
            staging_folder.remove()
            raise
        self._names[label] = new_commit

    def retire_own(self, partitions: Iterable[str], label: str) -> None:
        """Record that a commit supersedes these partition folders in earlier commits.

        After `_RETAINED_COMMITS` writes, superseded versions written by this instance are deleted,
        along with the labels of emptied commits. Data written by earlier runs is never removed.
        """
        versions = dict.fromkeys(partitions, label)
        superseded = versions.keys() & self._own_versions.keys()
        self._replaced.append(
            {partition: self._own_versions[partition] for partition in superseded}
        )
        self._own_versions |= versions
        if len(self._replaced) == _RETAINED_COMMITS:
            for partition, old_label in self._replaced.popleft().items():
                commit_folder = self.folder / self._names[old_label]
                if commit_folder.find(re.sub("=[^/]*", "=*", partition)) == [partition]:
                    commit_folder.remove()
                    del self._names[old_label]
                else:
                    (commit_folder / partition).remove()
