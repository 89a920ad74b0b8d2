"""Validation rules for the detail layer, expressed as DataFrame filters and status columns.

Rows are checked in this order: required fields, check constraints, key uniqueness, foreign keys. A rejected row does
not reserve its key, so rows are filtered before deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kithmart.entities import ENTITIES, NULLABLE_FIELDS, Entity, Layer
from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import first_per_key
from kithmart.session import map_concurrently
from kithmart.warehouse.tables import ARRIVAL_ORDER, add_lineage_columns


def missing_field_sql(entity: Entity) -> str:
    """Return SQL for the name of the first required field that is null."""
    return _first_match_sql(
        {
            name: f"{name} IS NULL"
            for name in entity.fields
            if name not in NULLABLE_FIELDS
        }
    )


def failed_check_sql(entity: Entity) -> str:
    """Return SQL for the name of the first field that fails its check constraint."""
    return _first_match_sql(
        {name: f"NOT ({condition})" for name, condition in entity.checks.items()}
    )


def is_valid(entity: Entity) -> str:
    """Return the SQL predicate used by ``filter_valid_rows``."""
    return " AND ".join([entity.is_complete, *entity.checks.values()])


def filter_valid_rows(entity: Entity, df: DataFrame) -> DataFrame:
    """Return the rows that have no null fields and pass all check constraints."""
    return df.filter(is_valid(entity))


def filter_by_foreign_keys(entity: Entity, df: DataFrame, parents: Layer) -> DataFrame:
    """Return the rows whose foreign keys all exist in ``parents``, which must have one row per key."""
    for fk_col, parent in entity.parents.items():
        df = join_dimension(
            df, _select_parent_keys(parent, parents, fk_col), fk_col, "left_semi"
        )
    return df


def add_parent_flags(entity: Entity, df: DataFrame, parents: Layer) -> DataFrame:
    """Add ``<column>_found`` for each foreign key: true if it exists in ``parents``, null otherwise."""
    for fk_col, parent in entity.parents.items():
        parent_keys_df = _select_parent_keys(parent, parents, fk_col).selectExpr(
            "*", f"true AS {fk_col}_found"
        )
        df = join_dimension(df, parent_keys_df, fk_col, "left")
    return df


def missing_parent_sql(entity: Entity) -> str:
    """Return SQL for the name of the first foreign key that ``add_parent_flags`` did not match."""
    return _first_match_sql(
        {fk_col: f"{fk_col}_found IS NULL" for fk_col in entity.parents}
    )


def compute_accepted_layer(
    landed_layer: Layer, stored_keys: Layer | None = None
) -> Layer:
    """Return the rows that a single load into empty tables would insert. The input must include every parent entity.

    Parent keys come from ``stored_keys`` (see ``materialize_accepted_keys``) if present, and are recomputed otherwise.
    """
    accepted_keys = dict(stored_keys or {})
    accepted_layer = {}
    for entity in sorted(landed_layer, key=ENTITIES.index):
        valid_df = filter_by_foreign_keys(
            entity,
            filter_valid_rows(entity, add_lineage_columns(landed_layer[entity])),
            accepted_keys,
        )
        if entity not in accepted_keys:
            accepted_keys[entity] = valid_df.select(*entity.key).distinct()
        accepted_layer[entity] = first_per_key(valid_df, entity.key, ARRIVAL_ORDER)
    return accepted_layer


def materialize_accepted_keys(landed_layer: Layer) -> Layer:
    """Materialize only the keys of ``compute_accepted_layer``, for jobs that look them up repeatedly."""
    entities = sorted(landed_layer, key=ENTITIES.index)
    accepted_keys = {}

    def materialize_keys(entity: Entity) -> None:
        valid_df = filter_by_foreign_keys(
            entity, filter_valid_rows(entity, landed_layer[entity]), accepted_keys
        )
        accepted_keys[entity] = materialize(valid_df.select(*entity.key).distinct())

    map_concurrently(
        landed_layer[entities[0]].sparkSession,
        materialize_keys,
        entities,
        after=lambda entity: entity.parents.values(),
    )
    return {entity: accepted_keys[entity] for entity in entities}


def with_load_status(
    entity: Entity, df: DataFrame, stored_df: DataFrame, run_no: int | None = None
) -> DataFrame:
    """Add ``status`` and ``key_is_taken`` to the input rows of a load, given the table after that load.

    A valid row that was not inserted and did not arrive after the stored row for its key must be an orphan, so foreign
    keys need no recheck. With ``run_no``, every valid row whose key was inserted by an earlier run is a duplicate.
    """
    arrival_sql = f"struct({', '.join(ARRIVAL_ORDER)})"
    from_earlier_run = "false" if run_no is None else f"run_no < {run_no}"
    stored_keys_df = stored_df.selectExpr(
        *entity.key,
        f"{arrival_sql} AS _holder",
        f"{from_earlier_run} AS _from_earlier_run",
    )
    # Validate fields before the join to keep long text columns out of the shuffle.
    error_sql = f"""CASE WHEN {missing_field_sql(entity)} IS NOT NULL THEN 'invalid'
        WHEN {failed_check_sql(entity)} IS NOT NULL THEN 'check_failed' END AS _fault"""
    status_sql = f"""CASE WHEN _fault IS NOT NULL THEN _fault
        WHEN _from_earlier_run OR _holder < {arrival_sql} THEN 'duplicate'
        WHEN _holder = {arrival_sql} THEN 'inserted' ELSE 'orphan' END AS status"""
    df = add_lineage_columns(df)
    joined_df = join_dimension(
        df.selectExpr("*", error_sql), stored_keys_df, entity.key, "left"
    )
    return joined_df.selectExpr(
        *df.columns, status_sql, "_holder IS NOT NULL AS key_is_taken"
    )


def _select_parent_keys(parent: Entity, parents: Layer, fk_col: str) -> DataFrame:
    return parents[parent].select(*parent.key).toDF(fk_col)


def _first_match_sql(conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END" if branches else "CAST(NULL AS string)"
