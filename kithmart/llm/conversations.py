"""Detect structural defects in conversations and repair each conversation at minimum edit cost.

Messages are compared by digest and encoded as one symbol each, which gives every conversation a signature. Only the
distinct signatures are passed to the automaton, range-partitioned and sorted, so a shared suffix is solved again only
when it spans a partition boundary. The texts are shuffled once, to join them to the retained messages.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    count,
    count_if,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    right,
    shiftright,
    spark_partition_id,
    when,
)

from kithmart.llm.corpus import hint_shuffle_hash
from kithmart.llm.repair_automaton import (
    OTHER_ROLE,
    UNUSABLE,
    EditCosts,
    RepairAutomaton,
)
from kithmart.llm.runtime import Batches, map_batches, stage_to_scratch, temporary_stage
from kithmart.operators.combine import join_dimension

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = "s(?=u)|u(?=a)|a(?=u)"
DEFECT_TYPES = ("blank", "duplicate", "truncated")
# Messages with the same turn and role are ordered by a text prefix of this length, then by digest.
PREFIX_CHARS = 16
PIECE_MESSAGES = 4096
BATCH_ROWS = 10_000

SOLUTION_SCHEMA = pa.schema(
    {"cost": pa.int64(), "audit": pa.string(), "origins": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class RepairResult:
    """``report`` has one row per conversation, and ``messages`` has one row per message after the repair.

    The report contains ``gaps`` (turn numbers missing between the lowest and the highest), a message count for each of
    the ``DEFECT_TYPES``, ``illegal`` (invalid role transitions between adjacent messages), ``cost`` and ``audit``.
    A message has ``conv_id``, a zero-based ``position``, ``role``, ``text`` and the ``edit`` that produced it.
    """

    report: DataFrame
    messages: DataFrame


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each message is flagged with the first defect that applies: blank (whitespace only), duplicate (the same role and
    text occur earlier in the conversation), or truncated (it does not end in one of ``SENTENCE_TERMINATORS``). Blank
    and duplicate messages are always deleted. Roles are identified by their first letter. Among repairs of equal cost,
    the one whose audit string sorts first is applied.

    Null turns sort first; ties are broken by role and text prefix. A null role or text is treated as empty, and a
    repeated row is a duplicate. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input
    gives empty results. Texts may have any length. A long conversation is split across many tasks; only its signature
    and its edits, a few bytes per message, are aggregated into one row.
    """
    messages = _add_digests(rows)
    flagged = _flag_message_faults(messages)
    conversations = stage_to_scratch(_summarize_conversations(flagged))
    solved = join_dimension(
        conversations, solve_signatures(conversations, costs), "backwards"
    )
    report = solved.select("conv_id", "gaps", *DEFECT_TYPES, "illegal", "cost", "audit")
    return RepairResult(report, _apply_edits(solved, flagged, messages))


def solve_signatures(
    signatures: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the ``cost``, ``audit`` and ``origins`` of each distinct reversed signature in column ``backwards``."""
    distinct = signatures.select("backwards").distinct()
    ordered = distinct.repartitionByRange("backwards").sortWithinPartitions("backwards")
    schema = "backwards string, cost bigint, audit string, origins array<int>"
    return stage_to_scratch(
        map_batches(
            ordered,
            partial(_solve_signature_batches, automaton=RepairAutomaton(costs)),
            schema,
        )
    )


def compute_transcript_digests(messages: DataFrame) -> DataFrame:
    """Return the ``sha256`` of each non-empty conversation's ``role:text`` lines, hashed incrementally."""

    def hash_transcripts(batches: Batches) -> Batches:
        lines = (
            row
            for batch in batches
            for row in zip(batch["conv_id"], batch["line"].to_pylist())
        )
        digests = (
            (conv_id, _hash_parts(line for _, line in group))
            for conv_id, group in groupby(lines, itemgetter(0))
        )
        for chunk in batched(digests, BATCH_ROWS):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), names=["conv_id", "sha256"]
            )

    line_expr = r"binary(IF(position = 0, '', '\n') || role || ':' || text) AS line"
    lines = messages.selectExpr("conv_id", "position", line_expr).repartition("conv_id")
    schema = f"conv_id {dict(messages.dtypes)['conv_id']}, sha256 string"
    return map_batches(
        lines.sortWithinPartitions("conv_id", "position"), hash_transcripts, schema
    )


def _add_digests(rows: DataFrame) -> DataFrame:
    normalized = rows.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    digest_expr = "unhex(sha2(length(role) || ':' || role || text, 256)) AS digest"
    return normalized.filter("conv_id IS NOT NULL").selectExpr("*", digest_expr)


def _flag_message_faults(messages: DataFrame) -> DataFrame:
    """Add each message's defect type (``fault``) and consecutive global row number (``place``), and drop its text."""
    last_char = right(btrim("text", lit(WHITE_SPACE)), lit(1))
    metadata = messages.select(
        *("conv_id", "turn", "role", "digest"),
        left("text", lit(PREFIX_CHARS)).alias("opening"),
        when(last_char == "", "blank")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
        .alias("fault"),
        # Tiebreaker that lets range partitioning split identical rows across partitions.
        spark_partition_id().alias("split"),
    )
    sort_keys = ("conv_id", "turn", "role", "opening", "digest", "split")
    ordered = (
        metadata.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("opening", "split")
    )
    with temporary_stage(
        ordered.withColumn("place", monotonically_increasing_id())
    ) as indexed:
        first_seen = indexed.groupBy("conv_id", "digest").agg(
            F.min("place").alias("first_place")
        )
        defect_expr = "IF(place = first_place OR fault <=> 'blank', fault, 'duplicate')"
        flagged = join_dimension(
            indexed, hint_shuffle_hash(first_seen), ["conv_id", "digest"]
        ).withColumn("fault", expr(defect_expr))
        return stage_to_scratch(
            _assign_global_positions(flagged, indexed).drop("first_place")
        )


def _assign_global_positions(rows: DataFrame, indexed: DataFrame) -> DataFrame:
    """Convert the per-partition ids in ``place`` to consecutive row numbers. Broadcasts one row per partition."""
    partition_id = shiftright("place", 33)
    sizes = indexed.groupBy(partition_id.alias("task")).agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    offsets = sizes.select(
        "task",
        (F.sum("rows").over(Window.orderBy("task")) - col("last")).alias("shift"),
    )
    with_offsets = rows.join(broadcast(offsets), partition_id == col("task"))
    return with_offsets.withColumn("place", expr("place + shift")).drop("task", "shift")


def _summarize_conversations(flagged: DataFrame) -> DataFrame:
    """Compute each conversation's defect counts, start position and reversed signature, pre-aggregating in chunks."""
    initial_expr = f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}') AS initial"
    symbol_expr = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{UNUSABLE}' END"
    sorted_parts = expr(
        "sort_array(collect_list(struct(place, initial, symbol))) AS parts"
    )
    concat_exprs = (
        "array_join(parts.initial, '') AS initial",
        "array_join(parts.symbol, '') AS symbol",
    )
    chunks = (
        flagged.selectExpr(
            "conv_id", "place", "fault", initial_expr, f"{symbol_expr} AS symbol"
        )
        .groupBy("conv_id", expr(f"place DIV {PIECE_MESSAGES}"))
        .agg(
            sorted_parts,
            *[
                count_if(col("fault") == defect).alias(defect)
                for defect in DEFECT_TYPES
            ],
        )
        .selectExpr("conv_id", *DEFECT_TYPES, "parts[0].place AS place", *concat_exprs)
    )
    conversations = chunks.groupBy("conv_id").agg(
        sorted_parts, *[F.sum(defect).alias(defect) for defect in DEFECT_TYPES]
    )
    gaps_expr = "zeroifnull(max(turn) - min(turn) + 1 - count(DISTINCT turn)) AS gaps"
    return (
        conversations.selectExpr(
            "conv_id", *DEFECT_TYPES, "parts[0].place AS start", *concat_exprs
        )
        .join(
            hint_shuffle_hash(flagged.groupBy("conv_id").agg(expr(gaps_expr))),
            "conv_id",
        )
        .selectExpr(
            *("conv_id", "gaps", *DEFECT_TYPES, "start"),
            f"bigint(length(initial) - 1 - regexp_count(initial, '{VALID_ROLE_TRANSITIONS}')) AS illegal",
            "reverse(symbol) AS backwards",
        )
    )


def _apply_edits(
    solved: DataFrame, flagged: DataFrame, messages: DataFrame
) -> DataFrame:
    steps_expr = "arrays_zip(split(replace(audit, 'D'), ''), origins)"
    edits = (
        solved.filter("size(origins) > 0")
        .selectExpr(
            "conv_id",
            "start",
            "size(origins) AS size",
            f"posexplode({steps_expr}) AS (position, step)",
        )
        .selectExpr(
            *("conv_id", "position", "step.`0` AS edit"),
            # Give insertions join keys that match no message, to avoid skew on null.
            "coalesce(start + step.origins, -start - position) AS place",
            "IF((size - position) % 2 = 1, 'assistant', 'user') AS due",
        )
    )
    sources = edits.join(
        hint_shuffle_hash(flagged.select("place", "role", "digest")), "place", "left"
    )
    texts = messages.select("conv_id", "digest", "text").dropDuplicates(
        ["conv_id", "digest"]
    )
    return texts.join(
        hint_shuffle_hash(sources), ["conv_id", "digest"], "right"
    ).selectExpr(
        "conv_id",
        "position",
        "IF(edit = 'K', role, due) AS role",
        "nvl(text, '') AS text",
        "edit",
    )


def _solve_signature_batches(batches: Batches, automaton: RepairAutomaton) -> Batches:
    for batch in batches:
        solutions = [
            automaton.solve(signature)._asdict()
            for signature in batch["backwards"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(solutions, SOLUTION_SCHEMA).add_column(
            0, "backwards", batch["backwards"]
        )


def _hash_parts(parts) -> str:
    hasher = hashlib.sha256()
    for part in parts:
        hasher.update(part)
    return hasher.hexdigest()
