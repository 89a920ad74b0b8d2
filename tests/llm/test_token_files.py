import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithmart.llm import recipe, stream_vbyte
from kithmart.llm.queries import encoded_tokens
from kithmart.llm.token_files import (
    RANKING_FILE,
    decode_file,
    read_token_files,
    write_token_files,
)
from kithmart.llm.tokenizing import TextEncoder
from tests.llm.support import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import read_table, collect_sorted

FRAGMENTS = [
    *"aZ9é世😀 \n\t\r,.'-  \u0085\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(texts: list[str | None], end_id: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path())
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 2**24, 7]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])


@given(
    st.lists(
        st.builds(
            lambda value, shift: value >> shift,
            st.integers(0, 2**32 - 1),
            st.integers(0, 31),
        )
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_invalid_utf8_becomes_replacement_characters(encoders):
    encoder, tokenizer = encoders
    invalid_utf8 = b"made up\xff and broken\xc3 for the \xf0\x9f\x98test"
    expected = tokenizer.encode(
        invalid_utf8.decode(errors="replace"), add_special_tokens=False
    ).ids
    assert encoder.encode(pa.array([invalid_utf8]))[0].tolist() == expected


def test_token_files_store_documents_in_id_order(spark, tmp_path):
    rows = [
        *((doc_id * 3 % 61, make_random_text(doc_id, 200)) for doc_id in range(60)),
        *make_edge_case_rows(),
    ]
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        recipe.get_tokenizer_path(),
        70_000,
        4000,
    )
    stored = collect_sorted(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )

    doc_ids, texts = zip(*(row for row in rows if row[0] is not None))
    assert sorted(row[1:] for row in stored) == sorted(
        zip(doc_ids, reference_token_ids(texts, 70_000))
    )
    assert [row[1] for row in stored] == sorted(doc_ids)
    assert [row[0] for row in stored] == [
        0,
        *accumulate(len(row[2]) // 4 for row in stored[:-1]),
    ]

    files = sorted(output_dir.glob("*.tok"))
    ranking = np.fromfile(output_dir / RANKING_FILE, "<u4")
    assert collect_sorted(manifest, "file", "n_bytes") == [
        (file.name, file.stat().st_size) for file in files
    ]
    stream = b"".join(
        ids
        for file in files
        for ids in decode_file(file.read_bytes(), ranking)["ids"].to_pylist()
    )
    assert len(files) > 8 and stream == b"".join(row[2] for row in stored)
    assert (np.diff(np.bincount(np.frombuffer(stream, "<u4"))[ranking]) <= 0).all()
    assert sum(file.stat().st_size for file in files) < len(stream) / 2


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    path = str(tmp_path / "tokens")
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, path)
    write_token_files(make_documents_df(spark, []), path, recipe.get_tokenizer_path())
    assert collect_sorted(read_token_files(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), path, recipe.get_tokenizer_path()
        )


def test_query_matches_reference_tokenizer(spark, tiny_data):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_table(tiny_data, "documents")
        )
    )
    encoded = reference_token_ids(texts, 0)
    token_counts = [len(ids) // 4 for ids in encoded]
    result = encoded_tokens(spark, tiny_data)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4
    assert collect_sorted(result) == list(
        zip(
            doc_ids,
            [0, *accumulate(token_counts)],
            token_counts,
            map(zlib.crc32, encoded),
        )
    )
