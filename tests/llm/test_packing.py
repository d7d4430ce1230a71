"""Tests for tokenization, Hilbert curve ordering and sequence packing."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macroloom.llm import queries, tokens
from macroloom.llm.hilbert import hilbert_keys
from macroloom.llm.packing import assemble_sequences, curve_keys, pack_documents
from macroloom.llm.tokens import ID_TYPE, Encoder, default_tokenizer_path
from tests.llm.inputs import (
    documents,
    generate_text,
    read_sample_rows,
    count_values,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85   　'.,!/0é語😀\0",
    "  ",
    "a",
    "re",
    "s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_by_words(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, encode, texts):
    assert encode_by_words(encoder, texts) == [encode(text) for text in texts]


def test_full_cache_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert encode_by_words(encoder, [text]) == [encode(text)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(spark, default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    texts = [
        generate_text(n, 50) + f" topic{n % 5} subject{n % 5}" * 25 for n in range(200)
    ]
    topics = np.argsort(curve_keys(pa.array(texts))) % 5
    assert (topics[1:] == topics[:-1]).mean() > 0.8


def test_edge_case_rows_round_trip_through_packing(spark, encoder, encode):
    rows = [
        *enumerate(
            [
                None,
                "",
                " ",
                generate_text(1, 5000),
                "same",
                "same",
                *(generate_text(n, n) for n in range(60)),
            ]
        )
    ]
    rows += [(4, "same"), (4, "other"), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "row", "start", "end"
    )
    chunks_df = pack_documents(docs_df, encoder, end_id=1, sequence_length=100)
    sequences = (
        assemble_sequences(chunks_df, pad_id=0, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert {row.n_tokens for row in sequences[:-1]} == {100} and len(
        sequences[-1].ids
    ) == 400

    token_stream = np.frombuffer(
        b"".join(row.ids for row in sequences), ID_TYPE
    ).tolist()
    doc_spans = sorted(
        count_values(chunks_df, "doc_position", "doc_tokens", "doc_id", "curve_key")
    )
    actual = Counter(
        (doc_id, *token_stream[pos : pos + n]) for pos, n, doc_id, _ in doc_spans
    )
    assert actual == Counter((doc_id, *encode(text), 1) for doc_id, text in rows)
    assert [row[3] for row in doc_spans] == sorted(row[3] for row in doc_spans)
    assert count_values(
        pack_documents(docs_df.repartition(2), encoder, 1, 100), "*"
    ) == count_values(chunks_df, "*")


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(
    spark, encoder
):
    chunks_df = pack_documents(
        documents(spark, [(1, "one two three")]), encoder, end_id=70_000
    )
    assert np.frombuffer(assemble_sequences(chunks_df, 0).first().ids, ID_TYPE)[
        3:
    ].tolist() == [70_000]
    assert pack_documents(documents(spark, []), encoder, 1).collect() == []


def test_sample_is_packed_without_token_loss_or_gaps(spark, sample_dir, encode):
    tokens_by_doc = {
        doc_id: [*encode(text), 1]
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    position, packed_counts = 0, defaultdict(int)
    for chunk in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 2048
        ) and chunk.offset + chunk.length <= 2048
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], ID_TYPE)
        )
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
