"""Compute when scheduled loads would store each row, without running them.

A row is eligible in the first run where it has landed and its parents are stored, and the earliest eligible row is
kept for each key. One join per foreign key is therefore enough to simulate any number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from kithmart.detail.rules import filter_valid_rows
from kithmart.entities import ENTITIES, Entity, Layer
from kithmart.functions.times import period_number, period_start
from kithmart.operators.combine import join_dimension
from kithmart.operators.ranking import first_per_key


def simulate_scheduled_loads(raw_layer: Layer, interval_seconds: int = 300) -> Layer:
    """Return the rows stored by loads run at each multiple of the interval, with ``admitted_at`` and ``runs_waited``."""
    loaded: dict[Entity, DataFrame] = {}
    for entity in sorted(raw_layer, key=ENTITIES.index):
        # A row that lands exactly at a run's scheduled time is included in that run.
        first_run = (
            period_number("(loaded_at - INTERVAL '0.000001' SECOND)", interval_seconds)
            + 1
        )
        df = (
            filter_valid_rows(entity, raw_layer[entity])
            .withColumn("seen_in", first_run)
            .selectExpr("*", "seen_in AS run")
        )
        for column, parent in entity.parents.items():
            parent_runs = (
                loaded[parent].select(*parent.key, "run").toDF(column, "parent_run")
            )
            df = join_dimension(df, parent_runs, column).withColumn(
                "run", greatest("run", "parent_run")
            )
            df = df.drop("parent_run")
        loaded[entity] = first_per_key(df, entity.key, ["run", "raw_id"])
    timing_columns = {
        "admitted_at": period_start("run", interval_seconds),
        "runs_waited": expr("run - seen_in"),
    }
    return {
        entity: df.withColumns(timing_columns).drop("run", "seen_in")
        for entity, df in loaded.items()
    }
