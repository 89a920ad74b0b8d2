"""Export the graph as CSV files for an external graph database's bulk loader.

The files follow RFC 4180: UTF-8, a header row and CRLF after every record. Every value is quoted, so an empty string
is distinct from null. Timestamps are ISO 8601 in UTC with microsecond precision. Files are partitioned by label or
relationship, for example ``vertices/holds=Post`` or ``edges/holds=User-REACTED-Comment``.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kithmart.entities import TIME_FIELDS
from kithmart.graph.model import (
    ENDPOINT_LABELS,
    LABELS,
    NEEDED_VERTICES,
    RELATIONSHIPS,
    Label,
    Relationship,
)
from kithmart.graph.sync import named_vertices
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.session import (
    bulk_job_settings,
    scratch_scope,
    get_shuffle_partitions,
    run_concurrently,
)
from kithmart.sources.buckets import BLOCK_BYTES, list_bucket
from kithmart.sources.connections import resolve_store
from kithmart.sources.tables import to_schema_ddl
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import EDGES, VERTICES, columns_of_type


class ExportFileSpec(NamedTuple):
    """File layout for a vertex label or a relationship between two labels. ``fields`` maps CSV fields to columns."""

    name: str
    ends: tuple[str, ...]
    fields: dict[str, str]

    @property
    def holds(self) -> str:
        return f"-{self.name}-".join(self.ends) or self.name

    @property
    def folder(self) -> str:
        return f"{'edges' if self.ends else 'vertices'}/holds={self.holds}"


def _vertex_file_spec(label: Label) -> ExportFileSpec:
    columns = dict(zip(label.entity.key, ("vertex_id", "second_id"))) | {
        label.entity.time_field: "created_at"
    }
    columns |= {
        getattr(label, column): column
        for column in ("content", "owner_id", "ref_id", "kind")
    }
    return ExportFileSpec(
        label.name, (), {field: columns[field] for field in label.entity.fields}
    )


def _edge_file_specs(relationship: Relationship) -> list[ExportFileSpec]:
    fields = {
        "src": "src",
        "dst": "dst",
        relationship.ts: "ts",
        relationship.reaction: "reaction",
    }
    fields.pop("NULL", None)
    sources, targets = (
        [label for label in ENDPOINT_LABELS if f"'{label}'" in endpoint[0]]
        for endpoint in (relationship.src, relationship.dst)
    )
    return [
        ExportFileSpec(relationship.name, (source, target), fields)
        for source in sources
        for target in targets
    ]


VERTEX_FILE_SPECS = tuple(map(_vertex_file_spec, LABELS))
EDGE_FILE_SPECS = tuple(
    spec for relationship in RELATIONSHIPS for spec in _edge_file_specs(relationship)
)


def export_graph(warehouse: Warehouse, output_dir: str) -> None:
    """Write the stored graph to the ``vertices`` and ``edges`` subdirectories, which must not already exist.

    An edge is exported only if both its endpoints are, since a single dangling edge would fail the bulk load.
    """
    # List the edge files first, because a concurrent sync writes its vertices before its edges.
    edges = warehouse.read(EDGES)
    vertices = warehouse.read(VERTICES)

    def filter_vertices(label: str) -> DataFrame:
        return vertices.filter(col("label") == label)

    def filter_edges(
        spec: ExportFileSpec, missing_vertices: DataFrame | None
    ) -> DataFrame:
        df = edges.filter(col("rel") == spec.name)
        for endpoint, label in zip(("src", "dst"), spec.ends):
            df = df.filter(f"{endpoint}_label = '{label}' AND {endpoint} IS NOT NULL")
            if missing_vertices is not None:
                df = join_dimension(
                    df,
                    missing_vertices.filter(f"label = '{label}'")
                    .select("vertex_id")
                    .toDF(endpoint),
                    endpoint,
                    "left_anti",
                )
        return df

    def write_edges() -> None:
        # Anti-join on IDs only, so the edge rows are never shuffled when no vertices are missing.
        endpoints = named_vertices(edges, NEEDED_VERTICES[:2])
        missing_vertices = materialize(
            endpoints.join(
                vertices.filter(f"label IN {ENDPOINT_LABELS}"),
                endpoints.columns,
                "left_anti",
            )
        )
        missing_vertices = None if missing_vertices.isEmpty() else missing_vertices
        _write_csv_files(
            [
                _to_csv_records(spec, filter_edges(spec, missing_vertices))
                for spec in EDGE_FILE_SPECS
            ],
            f"{output_dir}/edges",
        )

    with scratch_scope(), bulk_job_settings(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda: _write_csv_files(
                [
                    _to_csv_records(spec, filter_vertices(spec.name))
                    for spec in VERTEX_FILE_SPECS
                ],
                f"{output_dir}/vertices",
            ),
            write_edges,
        )


def read_graph_export(
    spark: SparkSession, export_dir: str
) -> list[tuple[ExportFileSpec, DataFrame]]:
    """Read a typed DataFrame for each file spec. Tasks parse with PyArrow, as Spark's reader alters some characters."""
    store = resolve_store(spark, export_dir)
    files = list_bucket(spark, store).select("object_key")

    def read_files(spec: ExportFileSpec) -> DataFrame:
        field_names = list(spec.fields)

        def parse_csv(batches):
            filesystem, root = store.connect()
            convert_options = csv.ConvertOptions(
                column_types=dict.fromkeys(field_names, pa.string()),
                include_columns=field_names,
            )
            csv_options = (
                csv.ReadOptions(block_size=BLOCK_BYTES),
                csv.ParseOptions(newlines_in_values=True),
                convert_options,
            )
            for key in (
                key for batch in batches for key in batch["object_key"].to_pylist()
            ):
                with filesystem.open_input_stream(f"{root}/{key}") as stream:
                    yield from csv.open_csv(stream, *csv_options)

        spec_files = files.filter(
            col("object_key").startswith(f"{spec.folder}/part-")
        ).repartition(get_shuffle_partitions(spark))
        raw_df = spec_files.mapInArrow(
            parse_csv, to_schema_ddl(columns_of_type("string", *field_names))
        )
        return raw_df.withColumns(
            {
                name: col(name).cast("timestamp_ntz")
                for name in field_names
                if name in TIME_FIELDS
            }
        )

    return [(spec, read_files(spec)) for spec in (*VERTEX_FILE_SPECS, *EDGE_FILE_SPECS)]


def profile_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return record count, distinct count, string bytes and latest time per label or relationship and ``field``."""

    def stack_args_sql(field: str) -> str:
        value_exprs = (
            f"string(NULL), {field}"
            if field in TIME_FIELDS
            else f"{field}, CAST(NULL AS timestamp_ntz)"
        )
        return f"'{field}', {value_exprs}"

    unpivoted_dfs = []
    for spec, df in read_graph_export(spark, export_dir):
        stack_expr = f"stack({len(spec.fields)}, {', '.join(map(stack_args_sql, spec.fields))}) AS (field, text, time)"
        unpivoted_dfs.append(df.selectExpr(f"'{spec.name}' AS name", stack_expr))
    value_counts = (
        union_all(unpivoted_dfs).groupBy("name", "field", "text", "time").count()
    )
    return value_counts.groupBy("name", "field").agg(
        expr("sum(count) AS records"),
        expr("count(*) AS distinct_values"),
        expr("sum(count * octet_length(text)) AS string_bytes"),
        expr("max(time) AS latest_time"),
    )


def _to_csv_records(spec: ExportFileSpec, df: DataFrame) -> DataFrame:
    """Format rows as CSV records, prepending the header to the first record of each partition.

    Spark's CSV writer is avoided because it would also convert line feeds inside values to CRLF.
    """
    header = ",".join(f'"{field}"' for field in spec.fields)
    record_expr = f"concat_ws(',', {', '.join(_quote_csv_field_sql(field, column) for field, column in spec.fields.items())})"
    return df.selectExpr(
        f"{record_expr} AS record",
        f"monotonically_increasing_id() % {1 << 33} AS place",
    ).selectExpr(
        f"'{spec.holds}' AS holds",
        "place",
        rf"IF(place = 0, '{header}\r\n', '') || record AS record",
    )


def _write_csv_files(record_dfs: list[DataFrame], path: str) -> None:
    records = union_all(record_dfs).sortWithinPartitions("holds", "place").drop("place")
    records.write.option("maxRecordsPerFile", 0).partitionBy("holds").text(
        path, lineSep="\r\n"
    )


def _quote_csv_field_sql(field: str, column: str) -> str:
    if field in TIME_FIELDS:
        string_expr = f"string({column})"
        value_expr = f"replace(rpad(IF(contains({string_expr}, '.'), {string_expr}, {string_expr} || '.'), 26, '0'), ' ', 'T') || 'Z'"
    else:
        value_expr = f"""replace({column}, '"', '""')"""
    return f"""nvl('"' || {value_expr} || '"', '')"""
