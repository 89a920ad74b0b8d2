"""A positional inverted index for phrase and proximity search, built and queried using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    transform,
)

from kithmart.llm.corpus import (
    lower_ascii,
    deduplicate_by_key,
    hint_shuffle_hash,
    prefilter_by_bitmap,
)
from kithmart.llm.runtime import stage_to_scratch, write_and_reload
from kithmart.operators.combine import join_dimension
from kithmart.session import create_scratch_folder, get_shuffle_partitions

# Matches runs of digits, ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sorting postings needs about 20x the size of the source text. This ratio limits each task to 1/12 of the heap.
HEAP_PER_SEGMENT_BYTE = 240
# Target number of candidate matches per tile (salt bucket) of a posting list, across phrases where its term is rarest.
PROPOSALS_PER_TILE = 256
POSTING_WRITE_OPTIONS = {
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.block.size": str(32 << 20),
}


def extract_terms(text_col: str) -> Column:
    """Tokenize a text column into index terms, lowercasing ASCII letters only. Null text returns null."""
    return transform(
        regexp_extract_all(text_col, lit(TERM_PATTERN), 0),
        lambda word: lower_ascii(word),
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index of ``postings`` (``term``, ``doc_id``, ``position``) and ``terms`` (each term's ``count``).

    The index is partitioned by document: each file (segment) holds the posting lists of its own documents, clustered
    by term. Building it therefore never shuffles postings, and very frequent terms are spread across all segments. A
    sentinel posting with a null term follows each document's last word. Sentinels are stored contiguously, so readers
    can skip directly to them.
    """

    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> PhraseIndex:
        """Build a full-text index in the new directory ``path``, or in a scratch directory if omitted."""
        spark = documents.sparkSession
        path = path or create_scratch_folder(spark, "phrases").path
        documents = deduplicate_by_key(documents.select("doc_id", "text"))
        total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        segment_bytes = (
            spark.sparkContext._jsc.sc().executorMemory() << 20
        ) // HEAP_PER_SEGMENT_BYTE
        segments = documents.repartition(total_bytes // segment_bytes + 1, "doc_id")
        tokens = regexp_extract_all(coalesce("text", lit("")), lit(TERM_PATTERN), 0)
        words = segments.select("doc_id", posexplode(array_append(tokens, None)))
        postings = words.select(lower_ascii(col("col")), "doc_id", "pos").toDF(
            "term", "doc_id", "position"
        )
        # A single numeric sort key enables radix sort, which is several times faster than comparing strings.
        stored_postings = write_and_reload(
            postings.sortWithinPartitions(F.hash("term")),
            f"{path}/postings",
            POSTING_WRITE_OPTIONS,
        )
        return cls(
            stored_postings,
            write_and_reload(
                stored_postings.filter("term IS NOT NULL").groupBy("term").count(),
                f"{path}/terms",
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(
            spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/terms")
        )

    def word_counts(self) -> DataFrame:
        """Return the word count (``n_words``) for each ``doc_id``."""
        return self.postings.filter("term IS NULL").selectExpr(
            "doc_id", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all occurrences of the given phrases (columns ``phrase_id`` and ``terms``).

        Each term may be up to ``slack`` positions from its expected position relative to the phrase's rarest term.
        Returns ``phrase_id``, ``doc_id``, the ``first`` and ``last`` matched positions, and an ``exact`` match flag.

        The search scans the postings twice. The first scan generates candidate start positions from the rarest term
        and prunes nearly all of them using the second rarest. The second reads the more frequent terms' postings only
        for the remaining documents.
        """
        phrase_terms = stage_to_scratch(
            phrases.selectExpr(
                "phrase_id",
                "size(terms) AS length",
                "posexplode(terms) AS (offset, term)",
            )
        )
        query_plans = stage_to_scratch(
            join_dimension(
                phrase_terms,
                prefilter_by_bitmap(self.terms, phrase_terms, "term"),
                "term",
            )
            .groupBy("phrase_id", "length")
            .agg(
                expr(
                    "sort_array(collect_list(struct(count, offset, term))) AS by_rarity"
                )
            )
            .filter("size(by_rarity) = length")
            .selectExpr(
                "phrase_id",
                "by_rarity[0] AS rarest",
                "by_rarity[least(1, length - 1)] AS second",
            )
        )
        rare_terms = query_plans.selectExpr(
            "explode(array(rarest.term, second.term)) AS term"
        )
        rare_postings = stage_to_scratch(
            prefilter_by_bitmap(self.postings, rare_terms, "term")
        )
        candidates = _generate_candidates(rare_postings, query_plans)
        second_postings = prefilter_by_bitmap(
            rare_postings, query_plans.select("second.term"), "term"
        )
        starts = stage_to_scratch(
            _intersect_postings(candidates, second_postings, slack)
            .select("phrase_id", "doc_id", "start")
            .distinct()
        )

        candidate_postings = prefilter_by_bitmap(
            prefilter_by_bitmap(self.postings, starts, "doc_id"), phrase_terms, "term"
        )
        return (
            _intersect_postings(
                join_dimension(starts, phrase_terms, "phrase_id"),
                candidate_postings,
                slack,
            )
            .groupBy("phrase_id", "doc_id", "start", "length")
            .agg(
                expr("size(collect_set(offset)) AS met"),
                expr("count_if(shift = 0) AS in_place"),
                F.min("position").alias("first"),
                F.max("position").alias("last"),
            )
            .filter("met = length")
            .selectExpr(
                "phrase_id", "doc_id", "first", "last", "in_place = length AS exact"
            )
        )


def _generate_candidates(rare_postings: DataFrame, query_plans: DataFrame) -> DataFrame:
    """Join each phrase to its rarest term's postings, salting long lists shared by many phrases to avoid skew."""
    num_partitions = get_shuffle_partitions(rare_postings.sparkSession)
    rarest_terms = query_plans.select("phrase_id", "rarest.*", "second")
    tile_count_sql = f"least(ceil(sum(double(count)) / {PROPOSALS_PER_TILE}), max(count), {num_partitions}) AS tiles"
    tile_counts = hint_shuffle_hash(
        rarest_terms.groupBy("term").agg(expr(tile_count_sql))
    )
    postings = join_dimension(
        prefilter_by_bitmap(rare_postings, rarest_terms, "term"), tile_counts, "term"
    )
    postings = postings.selectExpr(
        "term", "doc_id", "position", "pmod(xxhash64(doc_id, position), tiles) AS tile"
    )
    phrases = join_dimension(rarest_terms, tile_counts, "term").selectExpr(
        "*", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    joined = postings.repartition(num_partitions, "term", "tile").join(
        hint_shuffle_hash(phrases), ["term", "tile"]
    )
    return joined.selectExpr(
        "phrase_id", "doc_id", "position - offset AS start", "second.*"
    )


def _intersect_postings(
    probes: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Join probes to postings of the same document and term within ``slack`` positions of ``start`` + ``offset``."""
    shifted = probes.selectExpr(
        "*", f"explode(sequence({-slack}, {slack})) AS shift"
    ).hint("merge")
    return shifted.selectExpr("*", "start + offset + shift AS position").join(
        postings, ["doc_id", "position", "term"]
    )
