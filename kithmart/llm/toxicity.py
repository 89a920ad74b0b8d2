"""Classify toxic text by comparing its compressed size under toxic and non-toxic Zstandard dictionaries.

Each dictionary is trained on windows of text from its own class. Toxic documents consist almost entirely of ordinary
words, so dictionaries trained on typical windows would be nearly identical and noise would dominate the signal.
A first pass over all examples therefore selects the words indicative of toxicity, and the toxic dictionary is trained
on those. The toxic compressor also includes the non-toxic dictionary as a fallback, so a window's compression gain
reflects only content that the non-toxic dictionary does not cover.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from kithmart.llm.arrays import rebatch_by_bytes, columns, splitmix64_hash
from kithmart.llm.calibration import Calibration, fit_platt_scaling
from kithmart.llm.compression import (
    build_compressor,
    train_zstd_dictionary,
    compute_compression_gains,
    encode_windows,
    tokenize_words,
)
from kithmart.llm.corpus import hint_shuffle_hash, prefilter_by_bitmap, to_utf8_bytes
from kithmart.llm.runtime import (
    Batches,
    map_batches,
    prepare_workers,
    release_memory,
    stage_to_scratch,
    temporary_stage,
)
from kithmart.operators.combine import join_dimension
from kithmart.operators.ranking import first_per_key, top_n_per_key

THRESHOLD = 0.7
DICTIONARY_BYTES = 128 << 10
SAMPLE_TEXTS = 4000
# Maximum indicative words sampled per text, and maximum size in bytes of a sampled window or word.
SAMPLE_WORDS, SAMPLE_BYTES = 32, 2048
NUM_FOLDS = 4
NUM_MINHASHES = 4
# A word is indicative if it, or its stem, is at least MIN_RATIO times as frequent in toxic texts and its log-likelihood
# ratio reaches EVIDENCE_FLOOR. Small training sets yield low scores, so the floor is capped at SHARE_OF_BEST times the
# top score.
STEM_BYTES = 5
MIN_RATIO = 20
EVIDENCE_FLOOR, SHARE_OF_BEST = 8.0, 0.75
CHUNK_BYTES = 4 << 20
# Features per text: the peak, rate and total of its windows' compression gains. For the rate and total, each window's
# gain is clipped to FULL_GAIN bytes so that one long word cannot outweigh many short ones.
SUMMARIES = ("peak", "rate", "total")
FULL_GAIN = 4


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is toxic. No other column is used."""
        return self.calibration.probability(
            _compression_gain_features(spark, [self.dictionaries], lit(0))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> ToxicityModel:
    """Fit a model on ``documents`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    Null labels are ignored, and conflicting labels resolve to toxic. All examples feed the first pass and the
    calibration, which uses out-of-fold scores: each example is compressed with dictionaries trained without it or its
    near-duplicates. Each class gets a dictionary of ``dictionary_bytes``, trained on at most ``sample_texts`` examples
    sampled by hash. With no labels every probability is 0.5; with a single class it is close to that class's label.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy(
        expr("bigint(doc_id) AS doc_id")
    )
    doc_labels = doc_labels.agg(expr("max(int(int(toxic) = 1)) AS toxic"))
    texts = documents.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    texts = join_dimension(
        prefilter_by_bitmap(texts, doc_labels, "doc_id"),
        hint_shuffle_hash(doc_labels),
        "doc_id",
    )
    with temporary_stage(texts.withColumn("family", _minhash(0))) as examples:
        examples = examples.withColumn("fold", pmod("family", lit(NUM_FOLDS)))
        with temporary_stage(_drop_near_duplicates(examples)) as deduplicated_df:
            *fold_dictionaries, final_dictionaries = _train_dictionaries(
                deduplicated_df, sample_texts, dictionary_bytes
            )
        features_df = examples.select(
            "toxic", *_compression_gain_features(spark, fold_dictionaries, col("fold"))
        ).toDF("toxic", *SUMMARIES)
        return ToxicityModel(
            final_dictionaries,
            fit_platt_scaling(
                features_df, list(map(col, SUMMARIES)), col("toxic") == 1
            ),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Rows are scored independently, including duplicates and rows without an id. Every window of a text is compressed.
    A null or empty text gets the same score as a text with no evidence for either class.
    """
    scored_df = documents.withColumn("score", model.probability(documents.sparkSession))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, leaving their columns unchanged."""
    return documents.filter(model.probability(documents.sparkSession) < threshold)


def _hash_words_and_stems(words: list[bytes]) -> np.ndarray:
    """Return two 64-bit hashes per word for frequency counting: one of the full word and one of its stem."""
    word_hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), "<u8")
    stems = np.array(words, f"S{STEM_BYTES}").astype("S8").view("<u8")
    return np.column_stack([word_hashes, splitmix64_hash(stems)])


def _minhash(seed: int) -> Column:
    """Return the MinHash of a text's five-word shingles, which near-duplicates are likely to share."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        minhashes = np.zeros(len(texts), np.uint64)
        for row_index, text in enumerate(texts.to_pylist()):
            shingle_hashes = _hash_words_and_stems(tokenize_words(text))[
                :, 0
            ] + np.uint64(seed)
            for _ in range(min(4, len(shingle_hashes) - 1)):
                shingle_hashes = (
                    splitmix64_hash(shingle_hashes[:-1]) + shingle_hashes[1:]
                )
            minhashes[row_index] = shingle_hashes.min() if len(shingle_hashes) else 0
        return pa.array(minhashes.view(np.int64))

    return arrow_udf(compute_minhashes, "bigint")("text")


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate each class by MinHash.

    Toxic texts are deduplicated on several hashes, since rare words in a heavily duplicated one would look indicative.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    non_toxic_df, toxic_df = (
        first_per_key(examples.filter(f"toxic = {label}"), ["family"], sort_keys)
        for label in (0, 1)
    )
    extra_minhashes = {
        f"family_{seed}": _minhash(seed) for seed in range(1, NUM_MINHASHES)
    }
    toxic_df = toxic_df.withColumns(extra_minhashes)
    for name in extra_minhashes:
        toxic_df = first_per_key(toxic_df, [name], sort_keys).drop(name)
    return non_toxic_df.union(toxic_df)


def _train_dictionaries(
    examples: DataFrame, sample_texts: int, dictionary_bytes: int
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair that uses all folds."""

    def sample_class(label: int) -> DataFrame:
        class_df = examples.filter(f"toxic = {label}").withColumn(
            "draw", xxhash64("family")
        )
        hash_cutoff = (
            class_df.select("draw")
            .orderBy("draw")
            .limit(sample_texts)
            .agg(F.max("draw"))
            .first()[0]
        )
        return class_df.filter(col("draw") <= hash_cutoff)

    non_toxic_windows = sample_class(0).select(
        "draw",
        "fold",
        arrow_udf(_sample_windows, "binary")("text", "draw").alias("window"),
    )
    non_toxic_windows = sorted(
        non_toxic_windows.filter(length("window").between(1, SAMPLE_BYTES)).collect()
    )
    indicative_words = sorted(
        _extract_indicative_words(
            sample_class(1), _find_indicative_hashes(examples)
        ).collect()
    )
    return [
        CompressionDictionaries(
            train_zstd_dictionary(
                [
                    bytes(row.window)
                    for row in non_toxic_windows
                    if row.fold != holdout_fold
                ],
                dictionary_bytes,
            ),
            train_zstd_dictionary(
                encode_windows(
                    [
                        bytes(row.word)
                        for row in indicative_words
                        if row.told_without >> holdout_fold & 1
                    ],
                    1,
                ),
                dictionary_bytes,
            ),
        )
        for holdout_fold in range(NUM_FOLDS + 1)
    ]


def _sample_windows(texts: pa.Array, sample_hashes: pa.Array) -> pa.Array:
    windows_per_text = (
        encode_windows(tokenize_words(text)) or [b""] for text in texts.to_pylist()
    )
    return pa.array(
        [
            windows[sample_hash % len(windows)]
            for windows, sample_hash in zip(windows_per_text, sample_hashes.to_pylist())
        ],
        pa.binary(),
    )


def _extract_indicative_words(
    toxic_df: DataFrame, indicative_hashes: DataFrame
) -> DataFrame:
    """Return each text's words whose word or stem hash is indicative.

    Bit n of ``told_without`` is set if the word is still selected when fold n is held out.
    """

    def explode_words(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, text in enumerate(batch["text"].to_pylist()):
                if words := [
                    word
                    for word in dict.fromkeys(tokenize_words(text))
                    if len(word) <= SAMPLE_BYTES
                ]:
                    rows = batch.select(["draw", "fold"]).take(
                        [row_index] * 2 * len(words)
                    )
                    hashes = pa.array(
                        _hash_words_and_stems(words).T.ravel().view(np.int64)
                    )
                    yield rows.append_column("word", pa.array(words * 2)).append_column(
                        "code", hashes
                    )

    schema = "draw bigint, fold bigint, word binary, code bigint"
    words_df = map_batches(
        toxic_df.select("draw", "fold", "text"), explode_words, schema
    )
    indicative_words = join_dimension(
        prefilter_by_bitmap(words_df, indicative_hashes, "code"),
        hint_shuffle_hash(indicative_hashes),
        "code",
    ).groupBy("draw", "word")
    indicative_words = indicative_words.agg(
        expr("bit_or(told_without & ~shiftleft(1, int(fold))) AS told_without")
    )
    return top_n_per_key(
        indicative_words, ["draw"], [xxhash64("draw", "word")], SAMPLE_WORDS
    )


def _find_indicative_hashes(examples: DataFrame) -> DataFrame:
    """Select the word and stem hashes indicative of toxicity, scored per held-out fold and then on all folds."""
    label_fold_pairs = [(label, fold) for label in (0, 1) for fold in range(NUM_FOLDS)]
    count_columns = [f"texts_{label}_{fold}" for label, fold in label_fold_pairs]
    totals = {
        (row.toxic, row.fold): row["count"]
        for row in examples.groupBy("toxic", "fold").count().collect()
    }

    def count_document_frequencies(batches: Batches) -> Batches:
        for chunk in rebatch_by_bytes(batches, "text", CHUNK_BYTES):
            labels, folds = columns(chunk, "toxic", "fold")
            hashes_per_text = [
                np.unique(
                    _hash_words_and_stems(tokenize_words(text)), return_counts=True
                )[0]
                for text in chunk["text"].to_pylist()
            ]
            unique_hashes, hash_indices = np.unique(
                np.concatenate(hashes_per_text), return_inverse=True
            )
            pair_indices = np.repeat(
                labels * NUM_FOLDS + folds, list(map(len, hashes_per_text))
            )
            counts = np.bincount(
                pair_indices * len(unique_hashes) + hash_indices,
                minlength=len(label_fold_pairs) * len(unique_hashes),
            ).astype(np.int32)
            yield pa.record_batch(
                [
                    unique_hashes.view(np.int64),
                    *np.split(counts, len(label_fold_pairs)),
                ],
                names=["code", *count_columns],
            )

    def compute_evidence_score(holdout_fold: int) -> Column:
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != holdout_fold]
        toxic_count, non_toxic_count = (
            sum(col(f"texts_{label}_{fold}") for fold in train_folds)
            for label in (1, 0)
        )
        class_totals = [
            sum(totals.get((label, fold), 0) for fold in train_folds)
            for label in (1, 0)
        ]
        return _class_evidence_score(toxic_count, non_toxic_count, *class_totals)

    schema = ", ".join(["code bigint", *(f"{name} int" for name in count_columns)])
    counts_df = map_batches(
        examples.select("text", "toxic", "fold"), count_document_frequencies, schema
    )
    counts_df = counts_df.groupBy("code").agg(
        *[F.sum(name).cast("double").alias(name) for name in count_columns]
    )
    score_columns = [
        compute_evidence_score(holdout_fold).alias(f"without_{holdout_fold}")
        for holdout_fold in range(NUM_FOLDS + 1)
    ]
    with temporary_stage(counts_df.select("code", *score_columns)) as scored_df:
        max_scores = scored_df.agg(*map(F.max, scored_df.columns[1:])).first()
        thresholds = [
            min(EVIDENCE_FLOOR, SHARE_OF_BEST * (max_score or EVIDENCE_FLOOR))
            for max_score in max_scores
        ]
        bitmask_expr = " + ".join(
            f"IF(without_{fold} >= {threshold}D, {1 << fold}, 0)"
            for fold, threshold in enumerate(thresholds)
        )
        return stage_to_scratch(
            scored_df.selectExpr("code", f"{bitmask_expr} AS told_without").filter(
                "told_without > 0"
            )
        )


def _class_evidence_score(
    class_count: Column, other_count: Column, class_total: int, other_total: int
) -> Column:
    """Return the log-likelihood ratio of a hash's document counts inside and outside a class.

    The score is zero if either total is zero, or if the hash is less than ``MIN_RATIO`` times as frequent in the class.
    """
    if not class_total or not other_total:
        return lit(0.0)
    class_prior = class_total / (class_total + other_total)
    llr_terms = [
        when(
            observed > 0,
            observed * log(observed / ((class_count + other_count) * prior)),
        ).otherwise(0.0)
        for observed, prior in (
            (class_count, class_prior),
            (other_count, 1 - class_prior),
        )
    ]
    return when(
        class_count / class_total >= MIN_RATIO * other_count / other_total,
        llr_terms[0] + llr_terms[1],
    ).otherwise(0.0)


def _compression_gain_features(
    spark: SparkSession,
    dictionary_pairs: Sequence[CompressionDictionaries],
    pair_index: Column,
) -> list[Column]:
    """Return the log-scaled ``SUMMARIES`` of the bytes saved per window by the toxic dictionary at ``pair_index``."""

    def compute_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compressors = [
            (build_compressor(non_toxic), build_compressor(toxic + non_toxic))
            for non_toxic, toxic in dictionary_pairs
        ]
        for texts, pair_indices in batches:
            gains_per_text = [
                compute_compression_gains(text, *compressors[index])
                for text, index in zip(texts.to_pylist(), pair_indices.to_pylist())
            ]
            clipped_totals = [
                np.clip(gains, 0, FULL_GAIN).sum() for gains in gains_per_text
            ]
            summaries = [
                [max(0, *gains) for gains in gains_per_text],
                10 * np.divide(clipped_totals, list(map(len, gains_per_text))),
                clipped_totals,
            ]
            yield pa.StructArray.from_arrays(list(np.log1p(summaries)), SUMMARIES)
        release_memory()

    prepare_workers(spark)
    features = arrow_udf(
        compute_features, ", ".join(f"{name} double" for name in SUMMARIES)
    )(to_utf8_bytes(), pair_index)
    return [features[name] for name in SUMMARIES]
