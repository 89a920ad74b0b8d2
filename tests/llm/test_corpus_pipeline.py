from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kithmart.llm.simhash import compute_simhash
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    expected_texts_by_id,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_simhash import reference_groups
from tests.support import make_df, read_table, collect_sorted


def test_each_stage_processes_previous_stage_output(spark, small_data, tmp_path):
    encoded = collect_sorted(
        corpus_pipeline.run(spark, small_data, str(tmp_path)), "start", "doc_id"
    )
    original = {row["doc_id"]: row for row in read_table(small_data, "documents")}
    stages = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(row == original[row["doc_id"]] for rows in stages for row in rows)
    non_toxic, deduplicated, decontaminated = (
        expected_texts_by_id([(row["doc_id"], row["text"]) for row in rows])
        for rows in stages[:3]
    )
    assert len(original) > len(non_toxic) > len(deduplicated) > len(decontaminated)

    confusion = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_table(small_data, "labels")
    )
    assert (
        confusion[1, False] > confusion[1, True]
        and confusion[0, False] < 0.01 * confusion[0, True]
    )
    groups = reference_groups(
        {doc_id: compute_simhash(text) for doc_id, text in non_toxic.items()}, 2
    )
    assert set(deduplicated) == {component for _, _, component in groups}
    items = [
        (row["item_id"], row["text"]) for row in read_table(small_data, "benchmark")
    ]
    assert list(decontaminated) == [
        doc_id
        for doc_id, _, hits, _ in reference_contamination(deduplicated, items)
        if not hits
    ]

    copies = Counter(row["doc_id"] for row in stages[3])
    assert copies.keys() <= decontaminated.keys() and max(copies.values()) == 2
    word_counts = {doc_id: len(text.split()) for doc_id, text in decontaminated.items()}
    assert sum(map(word_counts.get, copies.elements())) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.02
    )
    encoded_ids = [doc_id for _, doc_id in encoded]
    assert encoded_ids == [row["doc_id"] for row in stages[3]]
    assert sum(prev == curr for prev, curr in pairwise(encoded_ids)) < 5
    quarters = [Counter() for _ in range(4)]
    for start, doc_id in encoded:
        quarters[4 * start // (encoded[-1][0] + 1)][
            original[doc_id]["source"]
        ] += word_counts[doc_id]
    overall = sum(quarters, Counter())
    for quarter in quarters:
        assert all(
            abs(quarter[name] / quarter.total() - size / overall.total()) < 0.03
            for name, size in overall.items()
        )
    assert list((tmp_path / "token_files").glob("*.tok"))


@pytest.mark.parametrize(
    "rows, kept",
    [([], set()), (make_edge_case_rows(), {-7, 1003, 1004, 1005})],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows, kept):
    tables = {
        "documents": make_documents_df(
            spark,
            [(*row, None) for row in rows],
            "doc_id bigint, text string, source string",
        ),
        "labels": make_df(spark, [(None, None)], "doc_id bigint, toxic int"),
        "benchmark": make_df(spark, [(None, None)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept
