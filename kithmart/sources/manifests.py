"""Manifests in which producers record the files they have added, so that consumers do not need to list the store.

A manifest is a JSON Lines file with records like ``{"object_key": "2024/batch_1.json"}``, kept outside the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithmart.sources.files import Folder

MANIFESTS_PER_BATCH = 10_000
# A key with an empty, "." or ".." path segment could alias another file or point outside the store.
INVALID_KEY_PATTERN = r"(^|/)\.{0,2}(/|\z)|\x00"


def write_manifest(keys_df: DataFrame, manifest_dir: str) -> None:
    """Append a manifest listing the files in the ``object_key`` column."""
    keys_df.select("object_key").hint("rebalance").write.mode("append").json(
        manifest_dir
    )


def stream_manifest_keys(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Stream each ``object_key`` from the manifests, skipping malformed lines and invalid keys."""
    Folder(spark, manifest_dir).create()
    reader = spark.readStream.schema("object_key string").options(
        maxFilesPerTrigger=MANIFESTS_PER_BATCH
    )
    return reader.json(manifest_dir).filter(
        ~col("object_key").rlike(INVALID_KEY_PATTERN)
    )
