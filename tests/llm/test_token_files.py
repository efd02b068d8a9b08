"""Tests that token files round-trip the exact token IDs produced by tokenizing each full text."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import vbyte
from reelmill.llm.token_files import (
    default_tokenizer_path,
    index_token_files,
    read_token_files,
    write_token_files,
)
from reelmill.llm.tokenizing import (
    TextEncoder,
    CachingWordEncoder,
    supports_word_caching,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"aAsSİΣß7٣ .,!'\"|<\n\r\t\x00\x1c\x85 ̸́̌日🙂",
    "'re",
    "J",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(default_tokenizer_path()).read_text(encoding="utf-8")
    assert supports_word_caching(tokenizer_json)
    return TextEncoder(tokenizer_json, "<u2"), CachingWordEncoder(tokenizer_json, "<u2")


def test_vbyte_control_and_data_stream_layout():
    control, data = vbyte.encode(
        np.array([1, 256, 65536, 2**32 - 1, 255, 7]), np.array([5, 1])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), bytes([0])]
    assert data.to_pylist() == [
        bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255]),
        bytes([7]),
    ]
    with pytest.raises(ValueError):
        vbyte.decode(control, pa.array([b"cut", b"\7"]), np.array([5, 1]))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        ),
        min_size=1,
    )
)
def test_vbyte_round_trip(sequences):
    counts = np.array(list(map(len, sequences)))
    control, data = vbyte.encode(np.array(sum(sequences, []), np.uint32), counts)
    assert vbyte.decode(control, data, counts).tolist() == sum(sequences, [])
    assert vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist() == sequences[-1]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30)
        .map("".join)
        .map(str.encode),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    expected, actual = (
        [values.tolist() for values in encoder.encode(texts)] for encoder in encoders
    )
    assert actual == expected


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_contain_all_rows_in_order(
    spark, like_a_cluster, sample_dir, tmp_path, name, end_id
):
    rows = EDGE_CASE_ROWS + table_rows(sample_dir, "documents", "doc_id", "text")[:200]
    tokenizer_file = str(Path(default_tokenizer_path()).with_name(name))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        add_conflicting_columns(documents(spark, rows), "n_tokens"),
        output_dir,
        tokenizer_file,
        end_id,
    )

    stored_rows = read_token_files(spark, output_dir).orderBy("place").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        expected,
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]

    offsets = accumulate([len(row.ids) // 4 for row in stored_rows], initial=0)
    expected_index = [
        (row.doc_id, offset, len(row.ids) // 4, zlib.crc32(row.ids))
        for row, offset in zip(stored_rows, offsets)
    ]
    assert_rows_equal(index_token_files(spark, output_dir), expected_index)
    occurrences = [
        row.occurrences
        for row in spark.read.parquet(f"{output_dir}/vocabulary")
        .orderBy("rank")
        .collect()
    ]
    assert occurrences == sorted(occurrences, reverse=True) and sum(occurrences) == sum(
        row[2] for row in expected_index
    )


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), default_tokenizer_path())
    assert index_token_files(spark, str(tmp_path)).collect() == []
