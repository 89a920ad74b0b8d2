"""Mix sources to target weights, using a low-discrepancy schedule that preserves them in every window of the mix.

Each source's documents are reshuffled for every epoch and split into blocks of equal word count. Slot i of the mix maps
to the point frac(i * golden ratio) and is assigned to the source whose subinterval of [0, 1) contains that point; the
n-th slot of a source holds its n-th block. In any n consecutive slots a source deviates from its share by O(log n)
blocks. Sources are processed as DataFrame rows, so there may be as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    spark_partition_id,
    struct,
)

from kithmart.llm.corpus import WORD_PATTERN, deduplicate_by_key, hint_shuffle_hash
from kithmart.llm.runtime import prepare_workers, stage_to_scratch
from kithmart.operators.combine import join_dimension
from kithmart.operators.ranking import add_running_sums
from kithmart.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_WORDS = 1024
RUN_CELLS = 1 << 14
# The fractional part of the golden ratio in 64-bit fixed point, which stays exact for any number of slots.
GOLDEN_RATIO_STEP = 0x9E3779B97F4A7C15
# A non-null join key for the source. It sorts by code point, with the null source last.
SOURCE_KEY = "nvl('+' || source, '~') AS source_key"


@dataclass(frozen=True)
class MixResult:
    """The output of ``mix_sources``.

    ``sizes`` has every document's ``size``, ``source``, ``source_size`` and the source's ``target``.

    ``pieces`` maps word ranges to blocks. Each row places ``n_words`` words of ``doc_id``, starting at ``first_word``,
    at word ``offset`` of the block in ``slot``. It also has the document's ``size``, ``source`` and ``epoch``. Slots
    define the order of the mix and have gaps near the end.
    """

    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with each document's words ``taken`` (including repeats) and its ``first_slot``."""
        doc_usage = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sizes.join(doc_usage, "doc_id", "left").fillna(0, ["taken"])

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents' rows, once per epoch, ordered by the position of their first block in the mix.

        A document truncated by its source's quota is included if at least half of it was taken. When the result is
        written, sorting the files by name preserves this order.
        """
        doc_epochs = self.pieces.groupBy("doc_id", "epoch", "size")
        doc_epochs = doc_epochs.agg(
            F.sum("n_words").alias("taken"), expr("min(struct(slot, offset)) AS place")
        )
        positions = doc_epochs.filter("2 * taken >= size").select("doc_id", "place")
        # Range-partition the positions before the join, since sampling the joined texts would run the join twice.
        n_partitions = get_shuffle_partitions(documents.sparkSession)
        positions = stage_to_scratch(
            positions.repartitionByRange(n_partitions, "place").withColumn(
                "part", spark_partition_id()
            )
        )
        doc_structs = deduplicate_by_key(documents).select(
            "doc_id", struct("*").alias("row")
        )
        joined = doc_structs.join(
            hint_shuffle_hash(positions), "doc_id"
        ).repartitionById(n_partitions, "part")
        return joined.sortWithinPartitions("place").select("row.*")

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return one row per slot, with ``slot``, ``source`` and the block's ``words``."""
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct("*")).alias("cuts")
        )
        texts = deduplicate_by_key(documents.select("doc_id", "text")).join(
            pieces_by_doc, "doc_id"
        )
        return (
            texts.select(
                "cuts", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
            )
            .select("words", inline("cuts"))
            .selectExpr(
                "slot",
                "source",
                "struct(offset, slice(words, first_word + 1, n_words) AS words) AS part",
            )
            .groupBy("slot", "source")
            .agg(expr("flatten(sort_array(collect_list(part)).words) AS words"))
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixResult:
    """Build a mix of ``budget`` times the corpus's word count, using at most ``max_epochs`` epochs of each ``source``.

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a sequence cycled over the
    sources in code point order. Null is a separate source and sorts last. Every source meets its target to the nearest
    word, because the schedule continues until all sources have their slots. Null and empty texts have no words and are
    skipped, and long texts span multiple blocks. The mix depends on the ids and the seed, not on the input's
    partitioning or row order. See the package docstring for other edge cases.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    sizes = stage_to_scratch(
        deduplicate_by_key(documents).select(
            "doc_id", col("source").cast("string"), word_count.alias("size")
        )
    )
    sizes = sizes.selectExpr("*", SOURCE_KEY)
    sources = _add_source_weights(
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights
    )
    quota_expr = (
        f"least(bigint(bround(target)), floor({max_epochs}D * source_size)) AS quota"
    )
    sources = stage_to_scratch(
        compute_capped_targets(sources, budget, max_epochs).selectExpr("*", quota_expr)
    )
    sizes = join_dimension(sizes, sources, "source_key")

    slots = source_schedule(
        sources.selectExpr(
            "source_no", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
        )
    )
    pieces = _split_into_blocks(sizes, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    pieces = pieces.select(
        "slot", "offset", "source", "epoch", "doc_id", "first_word", "n_words", "size"
    )
    return MixResult(
        sizes.select("doc_id", "size", "source", "source_size", "target"),
        stage_to_scratch(pieces),
    )


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, capped at ``max_epochs * source_size``.

    The excess over a cap is redistributed to the other sources (water-filling). With sources sorted by how soon they
    reach their cap, the remaining words per unit of weight rise while sources are capped and fall afterwards, so the
    maximum is the final allocation rate.
    """
    sources = sources.withColumn("limit", col("source_size") * float(max_epochs))
    total_size, total_weight = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(weight))"
    ).first()
    weighted = sources.filter("weight > 0").selectExpr(
        "source_no", "limit", "weight", "limit / weight AS lasts"
    )
    cumulative = _add_running_totals(
        weighted, ["lasts", "source_no"], {"limits": "limit", "weights": "weight"}
    )
    remaining_per_weight = (budget * total_size - expr("limits - limit")) / greatest(
        "weight", total_weight - expr("weights - weight")
    )
    words_per_weight = cumulative.agg(F.max(remaining_per_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", least("limit", col("weight") * words_per_weight)
    ).drop("limit")


def source_schedule(sources: DataFrame) -> DataFrame:
    """Assign a slot to each of a source's ``blocks``. Return ``slot``, ``source_no`` and the zero-based ``block``.

    The cumulative weights divide [0, 1) into one cell per block, so points can be matched to sources with an equi-join.
    Gaps between golden-ratio points are less than twice their mean spacing, so generating twice as many points as cells
    guarantees every source enough slots.
    """
    cumulative = stage_to_scratch(
        _add_running_totals(
            sources.filter("blocks > 0"), ["source_no"], {"reach": "blocks"}
        )
    )
    n_cells = cumulative.agg(F.max("reach")).first()[0] or 0

    def slot_to_cell(slot: pa.Array) -> pa.Array:
        points = (
            slot.to_numpy().astype(np.uint64) * np.uint64(GOLDEN_RATIO_STEP)
            >> np.uint64(11)
        ) / 2.0**53
        return pa.array((points * n_cells).astype(np.int64))

    spark = sources.sparkSession
    prepare_workers(spark)
    slot_cells = (
        spark.range(2 * n_cells)
        .toDF("slot")
        .withColumn("cell", arrow_udf(slot_to_cell, "bigint")("slot"))
    )
    # Split each source's cells into ranges so that a large source is exploded across many tasks.
    cell_ranges = cumulative.selectExpr(
        "*", f"explode(sequence(reach - blocks, reach - 1, {RUN_CELLS})) AS first"
    )
    cell_expr = (
        f"explode(sequence(first, least(first + {RUN_CELLS}, reach) - 1)) AS cell"
    )
    source_cells = cell_ranges.repartition(
        get_shuffle_partitions(spark), "first"
    ).selectExpr("source_no", "blocks", cell_expr)
    slots = stage_to_scratch(
        slot_cells.join(hint_shuffle_hash(source_cells), "cell").selectExpr(
            "slot", "source_no", "blocks", "1 AS one"
        )
    )
    band = expr(f"slot DIV {2 * n_cells // get_shuffle_partitions(spark) + 1}")
    ranked = add_running_sums(slots, ["source_no"], band, ["slot"], {"rank": "one"})
    return ranked.filter("rank <= blocks").selectExpr(
        "slot", "source_no", "rank - 1 AS block"
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``source_no`` (numbered from 1 in key order) and its ``weight``."""
    numbered = _add_running_totals(
        sources.withColumn("one", lit(1)), ["source_key"], {"source_no": "one"}
    ).drop("one")
    if not isinstance(weights, Mapping):
        weight_cycle = lit([float(max(weight, 0)) for weight in weights])
        return stage_to_scratch(
            numbered.withColumn(
                "weight", weight_cycle[expr(f"int((source_no - 1) % {len(weights)})")]
            )
        )
    weight_lookup = pa.table(
        {
            "source": pa.array(weights.keys(), "string"),
            "given": pa.array(weights.values(), "double"),
        }
    )
    weight_lookup = sources.sparkSession.createDataFrame(weight_lookup).selectExpr(
        SOURCE_KEY, "given"
    )
    return stage_to_scratch(
        numbered.join(weight_lookup, "source_key", "left").withColumn(
            "weight", expr("greatest(given, 0)")
        )
    )


def _add_running_totals(
    rows: DataFrame, order: list[str], sums: Mapping[str, str]
) -> DataFrame:
    partitioned = stage_to_scratch(
        rows.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )
    return add_running_sums(partitioned, [], col("range"), order, sums).drop("range")


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs and split them into blocks. Bands spread a large source over tasks."""
    n_bands = get_shuffle_partitions(sizes.sparkSession)
    doc_epochs = (
        sizes.filter("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0L, (quota - 1) DIV source_size)) AS epoch")
        .selectExpr("*", f"xxhash64(bigint(doc_id), epoch, {seed}L) AS draw")
    )
    band = expr(
        f"epoch * {n_bands} + shiftright((shiftright(draw, 32) + {2**31}) * {n_bands}, 32)"
    )
    return (
        add_running_sums(
            doc_epochs, ["source_no"], band, ["draw", "doc_id"], {"reach": "size"}
        )
        .selectExpr("*", "reach - size AS start", "least(reach, quota) AS end")
        .filter("start < end")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS cut")
        .selectExpr(
            "*",
            f"cut % {block_words} AS offset",
            "int(cut - start) AS first_word",
            f"int(least(end, (block + 1) * {block_words}) - cut) AS n_words",
        )
    )
