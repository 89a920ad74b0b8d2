"""Tests for connecting to, listing and monitoring object stores. All endpoints and credentials are fake."""

import os
import uuid
from bisect import bisect_right
from contextlib import ExitStack
from datetime import datetime, timezone
from hashlib import md5

import pyarrow as pa
import pytest
from kithmart.session import override_conf
from kithmart.sources import buckets
from kithmart.sources.buckets import list_bucket, iter_listing_rounds
from kithmart.sources.connections import get_named_store, resolve_store
from kithmart.sources.stores import ObjectMetadata, KeyRange, S3Store
from tests.support import collect_sorted
from tests.test_ingest import EVENT, write_files


class FakePaginatedBucket:
    """Fake S3 client that serves ListObjectsV2 pages of at most 40 entries."""

    def __init__(self, keys):
        self.keys, self.requests = sorted(keys), 0

    def list_objects_v2(self, **request):
        self.requests += 1
        prefix = request["Prefix"]
        contents = []
        common_prefixes = {}
        response = {"Contents": contents, "IsTruncated": False}
        for key in self.keys[
            bisect_right(
                self.keys, request.get("ContinuationToken", request["StartAfter"])
            ) :
        ]:
            if not key.startswith(prefix):
                continue
            name, delimiter, _ = key.removeprefix(prefix).partition(
                request.get("Delimiter", "\0")
            )
            if prefix + name + delimiter not in common_prefixes and len(contents) + len(
                common_prefixes
            ) == min(request["MaxKeys"], 40):
                response["IsTruncated"] = True
                break
            if delimiter:
                common_prefixes[prefix + name + delimiter] = None
            else:
                contents.append(
                    {
                        "Key": key,
                        "Size": len(key),
                        "LastModified": datetime.now(timezone.utc),
                    }
                )
            response["NextContinuationToken"] = key
        return response | {
            "CommonPrefixes": [
                {"Prefix": common_prefix} for common_prefix in common_prefixes
            ]
        }


@pytest.fixture
def configure(spark):
    with ExitStack() as stack:
        yield lambda settings: [
            stack.enter_context(override_conf(spark, *pair))
            for pair in settings.items()
        ]


def get_executor_connection_settings(spark, store):
    def read_settings(batches):
        filesystem, root = store.connect()
        (options,) = filesystem.__reduce__()[1]
        names = (
            "endpoint_override",
            "access_key",
            "secret_key",
            "force_virtual_addressing",
        )
        for _ in batches:
            yield pa.record_batch(
                {"value": [root, *(str(options[name]) for name in names)]}
            )

    return [
        value
        for (value,) in spark.range(0, 1, 1, 1)
        .mapInArrow(read_settings, "value string")
        .collect()
    ]


def test_flat_folder_listing_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "PAGE_KEYS", 50)
    files = {
        f"{prefix}{n}": EVENT[: n % 3]
        for n in range(300)
        for prefix in ("in", ".in", "_in", "in/a/")
    }
    bucket = write_files(tmp_path / "bucket", files)
    listing_dfs = list(iter_listing_rounds(spark, resolve_store(spark, bucket)))
    listed_rows = [
        row
        for df in listing_dfs
        for row in collect_sorted(df, "object_key", "size", "input_file_name()")
    ]
    assert sorted(row[:2] for row in listed_rows) == sorted(
        (key, len(content)) for key, content in files.items()
    )
    task_files = [task_file for _, _, task_file in listed_rows]
    assert max(map(task_files.count, set(task_files))) < len(files) / 3
    top_level_keys = collect_sorted(
        list_bucket(spark, bucket, "in", recursive=False), "object_key"
    )
    assert top_level_keys == sorted((f"in{n}",) for n in range(300))


@pytest.mark.parametrize("recursive", [True, False])
@pytest.mark.parametrize("prefix", ["", "batch_2024-0"])
def test_s3_listing_paginates_by_splitting_key_ranges(monkeypatch, prefix, recursive):
    keys = [
        f"batch_2024-{n % 12:02}-{n % 28:02}_{md5(bytes(n)).hexdigest()}.json"
        for n in range(8000)
    ]
    keys += [f"{folder}/{name}" for folder in range(150) for name in ("a", "é 🙂")] + [
        ".x",
        "_x",
        "~",
        "batch_2024-1",
    ]
    bucket = FakePaginatedBucket(
        [*(f"in/{key}" for key in keys), "in/", "in/7/", "inner", "out/x"]
    )
    monkeypatch.setattr(S3Store, "client", lambda store: bucket)
    ranges, listed_keys, rounds = [KeyRange(prefix)], [], 0
    while ranges:
        pages = [
            list(S3Store("live", "events/in").scan(key_range, recursive, 100))
            for key_range in ranges
        ]
        assert all(
            sum(isinstance(entry, ObjectMetadata) for entry in page) <= 140
            for page in pages
        )
        listed_keys += [
            entry.object_key
            for page in pages
            for entry in page
            if isinstance(entry, ObjectMetadata)
        ]
        ranges, rounds = [
            entry for page in pages for entry in page if isinstance(entry, KeyRange)
        ], rounds + 1
    assert sorted(listed_keys) == sorted(
        key for key in keys if key.startswith(prefix) and (recursive or "/" not in key)
    )
    assert rounds < 12 and bucket.requests < len(keys) / 4


def test_executors_connect_using_session_config(spark, configure):
    default_conf = {
        "endpoint": "shared.test",
        "endpoint.region": "north",
        "access.key": "anyone",
        "secret.key": "secret",
    }
    bucket_conf = {
        "endpoint": "own.test:9000",
        "connection.ssl.enabled": "false",
        "path.style.access": "true",
    }
    bucket_conf["access.key"] = "us"
    configure({f"fs.s3a.{name}": value for name, value in default_conf.items()})
    configure(
        {f"fs.s3a.bucket.events.{name}": value for name, value in bucket_conf.items()}
    )
    configure(
        {
            f"spark.kithmart.store.live.{name}": value
            for name, value in (default_conf | {"bucket": "events"}).items()
        }
    )
    path_store = resolve_store(spark, "s3a://events/batches/")
    named_store = get_named_store(spark, "live")
    assert get_executor_connection_settings(spark, path_store) == [
        "events/batches",
        "http://own.test:9000",
        "us",
        "secret",
        "False",
    ]
    assert get_executor_connection_settings(spark, named_store) == [
        "events",
        "https://shared.test",
        "anyone",
        "secret",
        "True",
    ]
    assert "secret" not in repr(named_store)
    with pytest.raises(ValueError, match="no bucket"):
        get_named_store(spark, "unknown")
