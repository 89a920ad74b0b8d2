"""Resolve object stores from the Spark session configuration."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession

from kithmart.sources.files import Folder, get_hadoop_conf
from kithmart.sources.stores import FolderStore, S3Store, Store

STORE_CONF_PREFIX = "spark.kithmart.store"
DEFAULT_STORE_NAME = "bucket"


def get_named_store(spark: SparkSession, name: str) -> Store:
    """Return the store configured under ``spark.kithmart.store.<name>.*``; see ``build_store_from_settings``."""
    return build_store_from_settings(
        spark,
        name,
        lambda option: spark.conf.get(f"{STORE_CONF_PREFIX}.{name}.{option}", None),
    )


def build_store_from_settings(
    spark: SparkSession, name: str, get_setting: Callable[[str], str | None]
) -> Store:
    """Build a store from its connection settings.

    The settings are ``bucket`` and the Hadoop S3A-style options ``endpoint``, ``endpoint.region``, ``access.key``,
    ``secret.key``, ``session.token``, ``path.style.access`` and ``connection.ssl.enabled``. A directory endpoint,
    such as ``file:/mnt/archive``, emulates an object store with one subdirectory per bucket.
    """
    bucket = get_setting("bucket")
    endpoint = get_setting("endpoint") or ""
    if not bucket:
        raise ValueError(f"The settings of the store {name!r} name no bucket.")
    if "/" in endpoint and not endpoint.startswith(("http://", "https://")):
        return resolve_store(spark, f"{endpoint.rstrip('/')}/{bucket}", name)
    return _build_s3_store(name, bucket, get_setting)


def resolve_store(
    spark: SparkSession, location: str | Store, name: str = DEFAULT_STORE_NAME
) -> Store:
    """Resolve a path to the store that Spark's built-in readers would use. A ``Store`` is returned unchanged.

    S3 paths use the session's ``fs.s3a.*`` settings, with per-bucket settings taking precedence. Paths in a ViewFS
    mount table resolve to their mount target.
    """
    if isinstance(location, Store):
        return location
    scheme, _, path = str(location).partition("://")
    if scheme not in ("s3", "s3a", "s3n"):
        location = Folder(spark, location).mounted_uri
        scheme, _, path = location.partition("://")
    if scheme not in ("s3", "s3a", "s3n"):
        return FolderStore(name, quote(location, safe=":/@"))
    hadoop_conf = get_hadoop_conf(spark)

    def get_setting(option: str) -> str | None:
        # getPassword also looks up values stored in a Hadoop credential provider.
        values = [
            hadoop_conf.getPassword(f"{prefix}.{option}")
            for prefix in (f"fs.s3a.bucket.{path.split('/')[0]}", "fs.s3a")
        ]
        return next(("".join(value) for value in values if value), None)

    return _build_s3_store(name, path, get_setting)


def _build_s3_store(
    name: str, path: str, get_setting: Callable[[str], str | None]
) -> S3Store:
    endpoint = get_setting("endpoint")
    if endpoint and "://" not in endpoint:
        endpoint = f"{'http' if get_setting('connection.ssl.enabled') == 'false' else 'https'}://{endpoint}"
    credentials = map(get_setting, ("access.key", "secret.key", "session.token"))
    path_style = get_setting("path.style.access") == "true"
    return S3Store(
        name,
        path.rstrip("/"),
        endpoint,
        get_setting("endpoint.region"),
        path_style,
        *credentials,
    )
