"""Test whole-text and chunked encoding against SentencePiece, and decoding by round trip."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cellweave.llm import queries
from cellweave.llm.lattice import (
    best_paths,
    best_states,
    max_plus_product,
    split,
    compute_transfer_matrices,
)
from cellweave.llm.pieces import Vocabulary
from cellweave.llm.texts import Texts
from cellweave.llm.tokenization import decode, encode, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    load_sample_rows,
)

TEXT_FRAGMENTS = [
    " ",
    " " * 23,
    "a" * 37,
    "the",
    "ing",
    "-" * 19,
    "\n",
    "é",
    "日本",
    "🧪",
    "▁",
    "<s>",
    "12",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=8), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def unigram(vocabulary):
    """Build a unigram model with the same pieces as `vocabulary` and random scores."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto()
    rng = random.Random(0)
    model.ParseFromString(vocabulary.processor.serialized_model_proto())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randrange(64, 640) / 64
    return Vocabulary(model.SerializeToString())


def tokenize_whole_and_chunked(model, text, chunk_bytes):
    normalized = model.normalize(text.encode())
    chunks = list(split(model, normalized, chunk_bytes))
    transfers = compute_transfer_matrices(model, chunks)
    states = best_states([transfer.matrix for transfer in transfers])
    segments = [
        chunk.data[
            transfer.entry_starts[entry_state] : transfer.exit_starts[exit_state]
        ]
        for chunk, transfer, entry_state, exit_state in zip(
            chunks, transfers, states, states[1:], strict=False
        )
    ]
    return [
        best_paths(model, Texts.of(texts))[0].tolist()
        for texts in ([normalized], segments)
    ]


@given(text=TEXTS, chunk_bytes=st.integers(104, 200))
@examples(deadline=None, max_examples=150)
def test_bpe_ids_match_sentencepiece_for_any_chunk_boundaries(
    vocabulary, text, chunk_bytes
):
    expected = vocabulary.processor.encode(text * 3)
    assert tokenize_whole_and_chunked(vocabulary, text * 3, chunk_bytes) == [
        expected,
        expected,
    ]


@given(text=TEXTS, chunk_bytes=st.integers(104, 200))
@examples(deadline=None, max_examples=60)
def test_unigram_path_scores_match_sentencepiece(unigram, text, chunk_bytes):
    expected = unigram.processor.encode(text * 3)
    for actual in tokenize_whole_and_chunked(unigram, text * 3, chunk_bytes):
        assert unigram.weights[actual].sum() == unigram.weights[expected].sum()
        assert unigram.processor.decode(actual) == unigram.processor.decode(expected)


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).choice([-np.inf, -3.0, -1.0, 0.0], (3, 5, 5))
    np.testing.assert_array_equal(
        max_plus_product(max_plus_product(a, b), c),
        max_plus_product(a, max_plus_product(b, c)),
    )


def test_encode_handles_edge_cases_and_large_documents(spark, vocabulary):
    large_text = make_random_text("giant", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        large_text,
        large_text.replace(" ", "")[:9000],
        "a" * 5001,
        " " * 1500,
        "🧪" * 400,
    ]
    rows = [
        *enumerate(texts),
        (10, large_text),
        (10, large_text[:3000]),
        (None, large_text[:3000]),
        (None, "x"),
    ]
    rows += [(20, "a▁mark"), (21, "a▁mark" * 200)]
    actual = encode(documents(spark, rows), vocabulary, 500).drop("n_tokens").collect()
    expected = [
        (i, vocabulary.processor.encode(text or ""), i not in (20, 21))
        for i, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_decode_handles_special_and_invalid_ids(spark, vocabulary):
    hello_ids = vocabulary.processor.encode("  Hello wörld\n")
    id_lists = [
        hello_ids,
        [1, *hello_ids, 2],
        [],
        None,
        [0],
        [99_999, None],
        [int(vocabulary.byte_ids[0xFF])],
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    actual = [
        row[0] for row in ids_df.select(decode(spark, "ids", vocabulary)).collect()
    ]
    assert actual == [
        "  Hello wörld\n",
        "  Hello wörld\n",
        "",
        None,
        "⁇ ",
        "⁇  ⁇ ",
        "�",
    ]


def test_empty_table(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_query_round_trips_sample_data(spark, sample_dir, vocabulary):
    texts = dict(load_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.sentencepiece_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: vocabulary.processor.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
