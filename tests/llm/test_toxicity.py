import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate, batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithmart.llm.compression import (
    PADDING,
    BYTE_ENCODING_TABLE,
    build_compressor,
    compute_compression_gains,
    encode_windows,
)
from kithmart.llm.queries import toxicity_scores
from kithmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import read_table, collect_sorted

LABEL_SCHEMA = "doc_id bigint, toxic int"
SCORE_COLUMNS = ("doc_id", "score")
# Synthetic placeholders for real insults.
INSULTS = ["grumblewort", "snarfle", "zonk", "quibblehead"]


def make_toxic_text(seed: int, words: int) -> str:
    return " ".join(
        [
            make_random_text(seed, words),
            *random.Random(seed).sample(INSULTS, 2),
            make_random_text(-seed, 10),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (make_random_text if doc_id % 5 else make_toxic_text)(
                doc_id, 20 + doc_id * 7 % 900
            ),
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    edge_case_labels = [
        (5, 0),
        (6, None),
        (None, 1),
        (999_999, 1),
        *((doc_id, 0) for doc_id, _ in make_edge_case_rows()),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_documents_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    toxic_texts = [
        make_toxic_text(5000, 30),
        make_toxic_text(5001, 40_000),
        f"SNARFLE! Quibblehead, {make_random_text(5002, 50)}",
    ]
    rows = [
        *enumerate(toxic_texts),
        *((doc_id, make_random_text(5000 + doc_id, 300)) for doc_id in range(3, 50)),
        *make_edge_case_rows(),
    ]
    corpus = make_documents_df(spark, rows)
    scored = score_toxicity(corpus, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.predicted) == [0, 1, 2]
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    filtered_df = drop_toxic(corpus, model)
    assert filtered_df.dtypes == corpus.dtypes
    assert Counter(collect_sorted(filtered_df, "doc_id", "text")) == Counter(rows[3:])


def test_unseen_inflection_scores_lower_than_exact_insult(spark, model):
    rows = list(
        enumerate(
            f"{word} {make_random_text(5003, 50)}"
            for word in ("", "snarfles", "snarfle")
        )
    )
    clean, inflected, exact = (
        score
        for _, score in collect_sorted(
            score_toxicity(make_documents_df(spark, rows), model), *SCORE_COLUMNS
        )
    )
    assert 20 * clean < inflected < exact


def test_learns_insults_from_few_examples(spark):
    # Each insult appears in three of the twelve toxic texts.
    rows = [
        (n, f"{make_random_text(n, 200, 30)} {INSULTS[n % 4] if n < 12 else ''}")
        for n in range(100)
    ]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(n, int(n < 12)) for n in range(100)], LABEL_SCHEMA),
    )
    unseen = [
        (n, f"{make_random_text(5000 + n, 200, 30)} {word}")
        for n, word in enumerate([*INSULTS, *[""] * 10])
    ]
    assert (
        collect_sorted(
            drop_toxic(make_documents_df(spark, unseen), fitted_model), "doc_id", "text"
        )
        == unseen[4:]
    )


def test_large_dictionary_gives_compression_gain_only_for_known_words():
    known_words = [f"{number}x".encode() for number in range(10_000, 18_192)]
    compressors = build_compressor(b""), build_compressor(
        b"".join(encode_windows(known_words, 1))
    )
    assert all(
        compute_compression_gains(word, *compressors)[0] > 4
        for word in known_words[::50]
    )
    assert set(
        compute_compression_gains(make_random_text(1, 10_000).encode(), *compressors)
    ) == {0}


def reference_score(text, model):
    def encode_word(word):
        first, *rest = accumulate(
            int(BYTE_ENCODING_TABLE[byte]) for byte in f"{word} ".encode()
        )
        return bytes([first % 256]) + b"".join(
            (prefix_sum % 65536).to_bytes(2, "little") for prefix_sum in rest
        )

    (ordinary, toxic), gains = model.dictionaries, []
    compressors = build_compressor(ordinary), build_compressor(toxic + ordinary)
    for words in batched(
        re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()), 32
    ):
        ordinary_size, toxic_size = (
            len(compressor.compress(b"".join(map(encode_word, words)) + PADDING))
            for compressor in compressors
        )
        gains.append(max(ordinary_size - toxic_size, 0))
    total_gain = sum(min(gain, 4) for gain in gains)
    features = map(
        math.log1p,
        (max(gains, default=0), 10 * total_gain / max(len(gains), 1), total_gain),
    )
    return 1 / (
        1
        + math.exp(
            -model.calibration.intercept
            - math.sumprod(model.calibration.slopes, features)
        )
    )


def test_scores_match_reference_and_depend_on_both_dictionaries(spark):
    # Include non-toxic words that share a prefix with the insults.
    rows = [
        (
            n,
            f"{(make_random_text if n % 5 else make_toxic_text)(n, 20)} snare grumpy quibs",
        )
        for n in range(600)
    ]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows),
        make_documents_df(
            spark, [(n, int(n % 5 == 0)) for n in range(600)], LABEL_SCHEMA
        ),
    )
    assert all(
        dictionary.startswith(b"\x37\xa4\x30\xec")
        for dictionary in fitted_model.dictionaries
    )
    scored = score_toxicity(
        make_documents_df(spark, rows[:20] + make_edge_case_rows()), fitted_model
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(row.text, fitted_model) for row in scored]
    )

    def ablate_dictionary(name):
        return replace(
            fitted_model, dictionaries=fitted_model.dictionaries._replace(**{name: b""})
        )

    assert (
        reference_score(rows[0][1], ablate_dictionary("toxic"))
        < 0.1
        < 0.9
        < reference_score(rows[0][1], fitted_model)
    )
    assert reference_score(
        rows[1][1], ablate_dictionary("ordinary")
    ) > 20 * reference_score(rows[1][1], fitted_model)


def test_large_clean_vocabulary_does_not_consume_toxic_dictionary_capacity(spark):
    def make_clean_text(seed):
        return " ".join(
            f"{number}q" for number in random.Random(seed).sample(range(20_000), 600)
        )

    rows = [
        (n, make_clean_text(n) if n % 2 else make_toxic_text(n, 30)) for n in range(800)
    ]
    labels_df = make_documents_df(
        spark, [(n, 1 - n % 2) for n in range(800)], LABEL_SCHEMA
    )
    small_model = fit_toxicity(
        make_documents_df(spark, rows),
        labels_df,
        sample_texts=200,
        dictionary_bytes=8192,
    )
    unseen = [
        (n, make_clean_text(n) if n % 2 else make_toxic_text(n, 30))
        for n in range(1000, 1200)
    ]
    assert len(small_model.dictionaries.ordinary) == 8192
    assert (
        collect_sorted(
            drop_toxic(make_documents_df(spark, unseen), small_model), "doc_id", "text"
        )
        == unseen[1::2]
    )


@pytest.mark.parametrize("toxic", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, toxic):
    corpus = make_documents_df(spark, [(n, make_random_text(n, 20)) for n in range(40)])
    fitted_model = fit_toxicity(
        corpus, make_documents_df(spark, [(n, toxic) for n in range(30)], LABEL_SCHEMA)
    )
    assert (
        collect_sorted(score_toxicity(corpus, fitted_model), "predicted")
        == [(toxic,)] * 40
    )


def test_held_out_labels_do_not_affect_scores(spark, tiny_data, tmp_path):
    labels = read_table(tiny_data, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_data}/documents.parquet")
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        toxicity_scores(spark, tiny_data)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "text")]])
def test_predicts_non_toxic_when_labels_are_empty(spark, rows):
    corpus = make_documents_df(spark, rows)
    scored_df = score_toxicity(
        corpus, fit_toxicity(corpus, make_documents_df(spark, [], LABEL_SCHEMA))
    )
    assert collect_sorted(scored_df, "score", "predicted") == [(0.5, 0)] * len(rows)


def test_query_precision_and_recall_on_held_out_labels(spark, large_data):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(large_data, "labels")
    }
    result = toxicity_scores(spark, large_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in result.collect()
        if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    ), confusion_matrix
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    ), confusion_matrix
