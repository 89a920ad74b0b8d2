"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithmart import Warehouse
from kithmart.entities import ENTITIES
from kithmart.warehouse.tables import Table

TIMESTAMP_TYPE = pa.timestamp("us")
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}
SCHEMAS = {
    f"raw_{entity.table}": pa.schema(
        {
            "raw_id": pa.int64(),
            **{
                name: TIMESTAMP_TYPE if name == entity.time_field else pa.string()
                for name in entity.fields
            },
            "loaded_at": TIMESTAMP_TYPE,
        }
    )
    for entity in ENTITIES
} | {
    "topic_messages": pa.schema(
        {
            "topic": "string",
            "partition_no": "int64",
            "offset_no": "int64",
            "sent_at": TIMESTAMP_TYPE,
            "payload": "binary",
        }
    ),
    "bucket_objects": pa.schema(
        {
            "object_key": pa.string(),
            "modified_at": TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
}


def at(text: str) -> datetime:
    """Parse ``MM-DD``, with an optional time of day, as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def landed(
    *events: tuple, loaded_at: datetime = at("07-01"), first_id: int = 1
) -> list[tuple]:
    """Build raw table rows by adding ``raw_id`` (in arrival order) and ``loaded_at`` to each event."""
    return [
        (raw_id, *fields, loaded_at)
        for raw_id, fields in enumerate(events, start=first_id)
    ]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only the given column expressions."""
    return sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type) pairs and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), sort_rows(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that the DataFrame's schema and rows match a DuckDB query over the same tables, and return the row count."""
    expected_dtypes, expected = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} are not {expected_dtypes}"
    assert_same_rows(collect_sorted(df), expected)
    return len(expected)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def measure_shuffle(spark: SparkSession):
    """Yield a Counter that is populated on exit with the shuffle write ``bytes`` and ``rows`` of the enclosed jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    return set(
        Path(warehouse.root.path.removeprefix("file:"), table.layer, table.name).rglob(
            "*.parquet"
        )
    )


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the paths of the files that the DataFrame's rows are read from."""
    return {
        Path(unquote(urlparse(uri).path))
        for (uri,) in df.selectExpr("input_file_name()").distinct().collect()
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite the files with invalid Parquet data so that any job reading them fails."""
    for path in files:
        path.write_bytes(b"not Parquet")


def with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new name to simulate access from another application."""
    return Warehouse(warehouse.spark, warehouse.root.path, f"other_{uuid.uuid4().hex}")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before_write(table: Table):
    """Inject a crash just before the enclosed job writes to ``table``, and assert that it occurs."""

    def inject_crash(write):
        def wrapper(warehouse, target, *args, **kwargs):
            if target is table:
                raise SimulatedCrash("stopped on purpose")
            return write(warehouse, target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="on purpose"
    ):
        for name in ("append", "replace_partitions", "rewrite"):
            patch.setattr(Warehouse, name, inject_crash(getattr(Warehouse, name)))
        yield
