"""Property graph jobs over the tables in ``data_dir``. Each job runs in a temporary warehouse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithmart.detail.rules import materialize_accepted_keys, compute_accepted_layer
from kithmart.entities import POST, USER
from kithmart.functions.times import DateLike, is_before_day, time_range_predicates
from kithmart.graph.export import export_graph, profile_export
from kithmart.operators.combine import union_all
from kithmart.operators.lineage import materialize, materialize_layer
from kithmart.operators.ranking import first_per_key
from kithmart.periods import LAST_MONTH, RUN_END_DATES
from kithmart.session import create_scratch_folder
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import EDGE_COLUMNS, EDGES, VERTEX_COLUMNS, VERTICES
