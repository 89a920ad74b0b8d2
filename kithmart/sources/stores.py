"""Serializable object stores that hold all their connection settings, so every process connects to the same store.

This module is pickled by value and shipped to tasks with a store, so it must not import other library modules.
"""

from __future__ import annotations

import os
import string
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import islice, pairwise
from typing import NamedTuple

from pyarrow.fs import FileSelector, FileSystem, FileType, S3FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of key ranges to split a large folder into.
FOLDER_RANGES = 32
ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)

Connection = tuple[FileSystem, str]
PutFunction = Callable[[Connection, str, bytes], None]


class ObjectMetadata(NamedTuple):
    object_key: str
    micros: int
    size: int


class KeyRange(NamedTuple):
    """The keys that start with ``prefix``, from ``after`` (exclusive) to the optional ``until`` (inclusive)."""

    prefix: str
    after: str = ""
    until: str | None = None

    def holds(self, key: str) -> bool:
        return (
            key.startswith(self.prefix)
            and self.after < key
            and (self.until is None or key <= self.until)
        )

    def cut_at(self, split_keys) -> list[KeyRange]:
        bounds = [
            self.after,
            *sorted(set(filter(self.holds, split_keys)) - {self.until}),
            self.until,
        ]
        return [KeyRange(self.prefix, *endpoints) for endpoints in pairwise(bounds)]


@dataclass(frozen=True)
class FolderStore:
    """A mounted or HDFS folder that PyArrow can open from its URI alone."""

    name: str
    uri: str

    def connect(self) -> Connection:
        """Return the file system and the root path that keys are relative to."""
        fs, root = FileSystem.from_uri(self.uri)
        return fs, root.rstrip("/")

    def exists(self) -> bool:
        fs, root = self.connect()
        return fs.get_file_info(root).type == FileType.Directory

    def scan(
        self, key_range: KeyRange, recursive: bool, page_size: int
    ) -> Iterator[ObjectMetadata | KeyRange]:
        """Yield metadata for one folder's files in the key range, and further ranges for its subfolders.

        Directory listings are unordered, so the first page of a large folder serves as a sample for choosing split
        points. Each resulting range streams the listing and fetches metadata only for its own files.
        """
        connection = self.connect()
        keys = (
            key
            for key in _list_children(
                connection, key_range.prefix[: key_range.prefix.rfind("/") + 1]
            )
            if key_range.holds(key)
        )
        if key_range == KeyRange(key_range.prefix):
            keys = sorted(islice(keys, page_size + 1))
            if len(keys) > page_size:
                yield from key_range.cut_at(keys[:: -(-len(keys) // FOLDER_RANGES)])
                return
        for key in keys:
            if metadata := get_object_metadata(connection, key):
                yield metadata
            elif recursive:
                yield KeyRange(f"{key}/")

    @contextmanager
    def writer(self) -> Iterator[PutFunction]:
        """Create the folder if it is missing, and yield a function that tasks call to write files atomically."""
        fs, root = self.connect()
        staging_dir = f"{root}/_drafts-{uuid.uuid4().hex}"

        def put(connection: Connection, key: str, content: bytes) -> None:
            staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
            with connection[0].open_output_stream(staging_path) as stream:
                stream.write(content)
            connection[0].move(staging_path, f"{root}/{key}")

        fs.create_dir(staging_dir)
        try:
            yield put
        finally:
            fs.delete_dir(staging_dir)


@dataclass(frozen=True)
class S3Store:
    """A bucket or bucket prefix in an S3-compatible service. Uses the host's default credentials if no keys are set.

    Listing requires ``boto3``, because PyArrow cannot start a listing at a given key.
    """

    name: str
    path: str
    endpoint: str | None = None
    region: str | None = None
    path_style: bool = False
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    def connect(self) -> Connection:
        fs = S3FileSystem(
            access_key=self.access_key,
            secret_key=self.secret_key,
            session_token=self.session_token,
            region=self.region,
            endpoint_override=self.endpoint,
            force_virtual_addressing=not self.path_style,
            allow_bucket_creation=True,
        )
        return fs, self.path

    def client(self):
        import boto3
        from botocore.config import Config

        session = boto3.Session(
            self.access_key, self.secret_key, self.session_token, self.region
        )
        config = Config(
            s3={"addressing_style": "path" if self.path_style else "virtual"}
        )
        return session.client("s3", endpoint_url=self.endpoint, config=config)

    def exists(self) -> bool:
        return (
            self.connect()[0].get_file_info(self.path.partition("/")[0]).type
            == FileType.Directory
        )

    def scan(
        self, key_range: KeyRange, recursive: bool, page_size: int
    ) -> Iterator[ObjectMetadata | KeyRange]:
        """Yield metadata for about one page of objects in the key range, and subranges covering the remainder.

        The remainder is split as if the keys were counters: at each higher character in the first position where the
        page's keys differ, and in every earlier position. Empty ranges cost one request; dense ones are split again.
        """
        bucket, _, root = f"{self.path}/".partition("/")
        request = {
            "Bucket": bucket,
            "Prefix": root + key_range.prefix,
            "StartAfter": root + key_range.after,
        }
        request |= {"MaxKeys": page_size} | ({} if recursive else {"Delimiter": "/"})
        client, listed_keys = self.client(), []
        while len(listed_keys) < page_size:
            response = client.list_objects_v2(**request)
            for entry in response.get("Contents", []):
                listed_keys.append(key := entry["Key"][len(root) :])
                if key_range.holds(key) and not key.endswith("/"):
                    yield ObjectMetadata(
                        key,
                        round(entry["LastModified"].timestamp() * 1e6),
                        entry["Size"],
                    )
            listed_keys += [
                entry["Prefix"][len(root) :] + chr(sys.maxunicode)
                for entry in response.get("CommonPrefixes", [])
            ]
            if (
                not response["IsTruncated"]
                or listed_keys
                and key_range.until is not None
                and max(listed_keys) >= key_range.until
            ):
                return
            request["ContinuationToken"] = response["NextContinuationToken"]
        last_key = max(listed_keys)
        common_prefix_len = len(os.path.commonprefix(listed_keys))
        indexed_chars = list(enumerate(last_key[: common_prefix_len + 1]))
        split_keys = [
            last_key[:i] + replacement
            for i, char in indexed_chars
            for alphabet in ALPHABETS
            if char in alphabet
            for replacement in alphabet
        ]
        yield from key_range._replace(after=last_key).cut_at(split_keys)

    @contextmanager
    def writer(self) -> Iterator[PutFunction]:
        """Create the bucket if it is missing, and yield a write function. S3 writes are already atomic."""

        def put(connection: Connection, key: str, content: bytes) -> None:
            with connection[0].open_output_stream(
                f"{connection[1]}/{key}", compression=None
            ) as stream:
                stream.write(content)

        if not self.exists():
            self.connect()[0].create_dir(self.path.partition("/")[0])
        yield put


Store = FolderStore | S3Store


def get_object_metadata(connection: Connection, key: str) -> ObjectMetadata | None:
    """Return a file's modification time and size (zeros if unavailable), or None for a folder."""
    with suppress(OSError):
        info = connection[0].get_file_info(f"{connection[1]}/{key}")
        return (
            None
            if info.type == FileType.Directory
            else ObjectMetadata(key, (info.mtime_ns or 0) // 1000, info.size or 0)
        )
    return ObjectMetadata(key, 0, 0)


def _list_children(connection: Connection, folder: str) -> Iterator[str]:
    """Yield the keys directly under a folder. Mounted folders are listed lazily; PyArrow lists all others eagerly."""
    fs = connection[0]
    path = f"{connection[1]}/{folder}"
    if fs.type_name != "local":
        yield from (
            folder + info.base_name
            for info in fs.get_file_info(FileSelector(path, allow_not_found=True))
        )
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(path) as entries:
        yield from (folder + entry.name for entry in entries)
