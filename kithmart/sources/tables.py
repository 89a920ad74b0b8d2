"""Source tables: raw landed events, plus broker messages and files awaiting ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kithmart.entities import ENTITIES, Entity, Layer
from kithmart.operators.ranking import first_per_key
from kithmart.session import apply_defaults

MESSAGE_SCHEMA = "topic string, partition_no bigint, offset_no bigint, sent_at timestamp_ntz, payload binary"
OBJECT_SCHEMA = "object_key string, modified_at timestamp_ntz, content binary"


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class SourceTables:
    """Reads the Parquet tables in one folder with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder

    def landed(self, entity: Entity) -> DataFrame:
        """Return the entity's raw, unvalidated events, including duplicates. ``raw_id`` gives the arrival order."""
        columns = {"raw_id": "bigint", **entity.columns, "loaded_at": "timestamp_ntz"}
        return self._read(f"raw_{entity.table}", to_schema_ddl(columns))

    def kept(self, entity: Entity) -> DataFrame:
        """Deduplicate to the first complete record per event key, without checking foreign keys or allowed values."""
        return first_per_key(
            self.landed(entity).filter(entity.is_complete), entity.key, ["raw_id"]
        )

    def landed_layer(self, *entities: Entity) -> Layer:
        return {entity: self.landed(entity) for entity in entities or ENTITIES}

    def kept_layer(self, *entities: Entity) -> Layer:
        return {entity: self.kept(entity) for entity in entities or ENTITIES}

    def messages(self) -> DataFrame:
        """Return one row per message in the broker."""
        return self._read("topic_messages", MESSAGE_SCHEMA)

    def object_states(self) -> DataFrame:
        """Return one row per snapshot of a file in the object store."""
        return self._read("bucket_objects", OBJECT_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
