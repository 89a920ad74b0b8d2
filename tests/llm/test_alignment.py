import hashlib
import os
import re
from base64 import b64decode
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kithmart.llm import alignment, recipe
from kithmart.llm.alignment import align_tokenizers
from kithmart.llm.queries import tokenizer_alignment
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import read_table, collect_sorted


def get_vocabulary_files():
    return recipe.get_tokenizer_path(), recipe.get_tokenizer_path(
        name=recipe.PIECE_VOCABULARY
    )


@cache
def load_reference_tokenizers():
    """Load both tokenizers and the BPE tokenizer's id-to-bytes mapping from its tiktoken rank file."""
    tokenizer = Tokenizer.from_file(get_vocabulary_files()[0])
    tokenizer.encode_special_tokens = True
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as lines:
        bytes_by_id = {
            int(rank): b64decode(token) for token, rank in map(bytes.split, lines)
        }
    return (
        tokenizer,
        SentencePieceProcessor(model_file=get_vocabulary_files()[1]),
        bytes_by_id,
    )


def reference_token_groups(text: str) -> list[tuple[list[int], list[int]]]:
    tokenizer, processor, bytes_by_id = load_reference_tokenizers()
    a_ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = processor.encode(text)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(processor.id_to_piece, b_ids)
    ]
    token_bytes = [bytes_by_id[token] for token in a_ids], pieces
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in token_bytes
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[low] : a_ends[high]], b_ids[b_ends[low] : b_ends[high]])
        for low, high in pairwise(boundaries)
    ]


def reference_alignment(texts: dict[int, str]):
    """Align each document independently, without deduplicating texts."""
    groups = {
        doc_id: reference_token_groups(text) for doc_id, text in sorted(texts.items())
    }
    counts = Counter(
        (a[-1], b[-1]) for doc_groups in groups.values() for a, b in doc_groups
    )
    max_counts = Counter()
    rows = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, doc_groups in groups.items():
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        token_counts = [
            sum(len(group[side]) for group in doc_groups) for side in (0, 1)
        ]
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in doc_groups]
        metrics = (
            len(doc_groups),
            len(links),
            sum(count == max_count for count, max_count in links),
            sum(count for count, _ in links),
        )
        rows.append(
            (
                doc_id,
                *token_counts,
                *metrics,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return (
        groups,
        sorted(
            (*pair, count, count == max_counts[pair[1]])
            for pair, count in counts.items()
        ),
        rows,
    )


def test_duplicate_texts_are_aligned_once_and_counted_per_document(spark, monkeypatch):
    monkeypatch.setattr(alignment, "COPIES_PER_SHARE", 8)
    edge_cases = [
        "<|endoftext|> <s></s><unk><0x41>",
        "loses its ▁ marker",
        "  two\r\n\tspaces  ",
        "漢字 😀�",
        " ",
    ]
    rows = [
        *enumerate(
            edge_cases
            + [
                make_random_text(doc_id % 3 and doc_id % 20, 30)
                for doc_id in range(150)
            ]
        ),
        *make_edge_case_rows(),
    ]
    texts = {
        doc_id: text.decode() for doc_id, text in expected_texts_by_id(rows).items()
    }
    aligned = align_tokenizers(make_documents_df(spark, rows), *get_vocabulary_files())
    groups, pair_counts, metrics = reference_alignment(texts)

    assert collect_sorted(aligned.texts, "copies") == sorted(
        (copies,) for copies in Counter(texts.values()).values()
    )
    assert collect_sorted(aligned.pair_counts) == pair_counts
    assert collect_sorted(aligned.measures()) == metrics
    assert (1, 0, 0, 0, 0, 0, 0, "") in metrics and groups[0]
    for row in aligned.groups().collect():
        sides = (row.a_ids, row.a_ends), (row.b_ids, row.b_ends)
        grouped_ids = [
            [ids[low:high] for low, high in pairwise([0, *ends])] for ids, ends in sides
        ]
        assert list(zip(*grouped_ids)) == groups.pop(row.doc_id)
    assert not groups


def test_invalid_utf8_yields_no_tokens(spark):
    corpus = make_documents_df(
        spark, [(1, b"cut \xc3"), (2, None)], "doc_id bigint, text binary"
    )
    metrics = align_tokenizers(
        corpus.selectExpr("doc_id", "string(text) AS text"), *get_vocabulary_files()
    ).measures()
    assert collect_sorted(metrics) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]


def test_empty_corpus(spark):
    assert (
        collect_sorted(
            align_tokenizers(
                make_documents_df(spark, []), *get_vocabulary_files()
            ).measures()
        )
        == []
    )


def test_query_matches_reference_alignment(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_table(small_data, "documents")}
    assert (
        collect_sorted(tokenizer_alignment(spark, small_data))
        == reference_alignment(texts)[2]
    )
