"""Paginated listing strategies for each type of file system.

This module runs in Python workers and is pickled by value with each task, so the package does not
need to be installed on the executors.
"""

import os
import string
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from importlib.util import find_spec
from itertools import pairwise
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
_SPLITS_BEYOND_ALPHABET = 10


class ListingEntry(NamedTuple):
    """A file or, if ``is_pending``, a folder's name range ``(after, until]`` still to be listed.

    ``path`` is the full file system path and ``file_path`` is relative to the root. ``size`` is
    None until the file's metadata has been fetched.
    """

    path: str
    file_path: str
    size: int | None = None
    micros: int | None = None
    is_pending: bool = False
    after: str = ""
    until: str | None = None


@dataclass(frozen=True)
class Lister:
    """Generic lister for any ``pyarrow.fs`` file system. Lists a whole folder in one call."""

    uri: str

    def root(self) -> ListingEntry:
        """Return the root entry: a pending folder or a single file."""
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        info = filesystem.get_file_info(path)
        return (
            _entry(info, info.base_name)
            if info.is_file
            else ListingEntry(path, "", is_pending=True)
        )

    def entries(self, pending: ListingEntry, page_size: int) -> Iterator[ListingEntry]:
        """Yield the files in a pending entry, plus new pending entries for other tasks to list."""
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        for info in filesystem.get_file_info(fs.FileSelector(pending.path)):
            yield _entry(info, pending.file_path + info.base_name)

    def looked_at(self, files: Sequence[ListingEntry]) -> Iterator[ListingEntry]:
        """Fetch each file's size and mtime. Deleted files are kept and later show as unreadable."""
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        infos = filesystem.get_file_info([file.path for file in files])
        return map(_entry, infos, (file.file_path for file in files))


class MountedLister(Lister):
    """Lister for local and network mounts, where names are cheap but each size needs a stat."""

    def entries(self, pending: ListingEntry, page_size: int) -> Iterator[ListingEntry]:
        with os.scandir(pending.path) as dir_entries:
            for dir_entry in dir_entries:
                name = os.fsencode(dir_entry.name).decode(errors="replace")
                path, relative_path = (
                    os.path.join(pending.path, name),
                    pending.file_path + name,
                )
                is_folder = dir_entry.is_dir()
                yield ListingEntry(
                    path, relative_path + "/" * is_folder, is_pending=is_folder
                )


@dataclass(frozen=True)
class ObjectStoreLister(Lister):
    """Lister for S3-compatible stores, which return keys in order from any starting key.

    Each task lists up to ``pages_per_task`` pages, then splits the rest of its key range into
    subranges for other tasks, so parallelism increases only where keys are dense.
    """

    connect: Callable[[], Any]
    pages_per_task: int = 16

    def root(self) -> ListingEntry:
        return ListingEntry(
            unquote(self.uri.partition("://")[2]).rstrip("/") + "/", "", is_pending=True
        )

    def entries(self, pending: ListingEntry, page_size: int) -> Iterator[ListingEntry]:
        bucket, _, prefix = pending.path.partition("/")
        client, names = self.connect(), []
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "StartAfter": prefix + pending.after,
        }
        for _ in range(self.pages_per_task):
            page = client.list_objects_v2(MaxKeys=page_size, **request)
            for item in page.get("Contents", ()):
                name = item["Key"].removeprefix(prefix)
                if pending.until is not None and name > pending.until:
                    return
                names.append(name)
                if not name.endswith("/"):
                    mtime_micros = int(item["LastModified"].timestamp()) * 10**6
                    yield ListingEntry(
                        pending.path + name, name, item["Size"], mtime_micros
                    )
            if not page["IsTruncated"]:
                return
            request["ContinuationToken"] = page["NextContinuationToken"]
        names = names or [pending.after]
        for after, until in pairwise(
            [names[-1], *compute_split_points(names, pending.until), pending.until]
        ):
            yield pending._replace(after=after, until=until)


def create_lister(uri: str, is_folder: bool = True) -> Lister:
    """Return the best lister for a URI. Listing S3 key ranges needs ``boto3`` on the executors."""
    if uri.startswith("file:"):
        return MountedLister(uri)
    if uri.startswith("s3:") and is_folder and find_spec("boto3"):
        return ObjectStoreLister(uri, _get_s3_client)
    return Lister(uri)


def compute_split_points(names: Sequence[str], upper_bound: str | None) -> list[str]:
    """Return split points for the key range between one task's ``names`` and ``upper_bound``.

    Each split point is a prefix of the last name with its final character replaced by a greater
    one, at or before the first position where the names differ. The ranges therefore start at about
    one task's worth of keys and widen with distance. Replacement characters come from the same
    alphabet, plus a sample of those that occur in the names.
    """
    last_name = names[-1]
    observed_chars = sorted(set("".join(names)))
    common_prefix_len = len(os.path.commonprefix(names))
    split_points = set()
    for index, current_char in enumerate(last_name[: common_prefix_len + 1]):
        alphabet_tail = "".join(
            alphabet.partition(current_char)[2] for alphabet in _ALPHABETS
        )
        extra_chars = [
            char for char in observed_chars if char > max(current_char + alphabet_tail)
        ]
        sampled_chars = extra_chars[:: len(extra_chars) // _SPLITS_BEYOND_ALPHABET + 1]
        split_points.update(
            last_name[:index] + replacement
            for replacement in (*alphabet_tail, *sampled_chars)
        )
    return sorted(
        point for point in split_points if upper_bound is None or point < upper_bound
    )


def _entry(info: fs.FileInfo, file_path: str) -> ListingEntry:
    if info.type == fs.FileType.Directory:
        return ListingEntry(info.path, f"{file_path}/", is_pending=True)
    return ListingEntry(
        info.path, file_path, info.size or 0, (info.mtime_ns or 0) // 1000
    )


def _get_s3_client() -> Any:
    import boto3

    return boto3.client("s3")
