"""Tests for SentencePiece segmentation sampling: distribution, determinism and decoding."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from specsift.llm import pieces
from specsift.llm.pieces import decode_ids, decode_pieces, encode_pieces, sample_ids
from specsift.llm.queries import PIECE_MODEL, load_piece_vocabulary
from tests.comparison import sort_rows, get_physical_plan, collect_sorted
from tests.llm.corpus import make_documents, make_edge_case_rows, make_prose


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return load_piece_vocabulary(os.path.join(tokenizer_dir, PIECE_MODEL))


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_MODEL))


def sample(vocabulary, texts, sharpness=1.0):
    return sample_ids(
        texts, np.arange(len(texts), dtype=np.uint64), vocabulary, sharpness
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if not processor.is_unknown(piece_id := processor.piece_to_id(text[:end])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("sharpness", [0.0, 0.2, 1.0])
def test_segmentation_frequencies_match_exact_probabilities(
    vocabulary, library, sharpness
):
    weights = {
        segmentation: math.exp(
            sharpness * vocabulary.log_probabilities[list(segmentation)].sum()
        )
        for segmentation in enumerate_segmentations(library, "▁then▁a")
    }
    n_samples = 40_000
    observed = Counter(
        map(tuple, sample(vocabulary, ["then a"] * n_samples, sharpness).to_pylist())
    )
    assert observed.keys() <= weights.keys()
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) <= 4 * math.sqrt(expected) + 1


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" \t\r\n▁<s>/0xAé中😀"), max_size=6))
def test_any_text_round_trips_with_decode_ids_and_sentencepiece(
    vocabulary, library, texts
):
    ids = sample(vocabulary, texts, sharpness=0.2)
    assert decode_ids(ids, vocabulary) == texts
    assert [
        library.decode(piece_ids) if piece_ids else "" for piece_ids in ids.to_pylist()
    ] == texts


def test_chunking_long_text_does_not_change_segmentation(vocabulary, monkeypatch):
    texts = [make_prose(1, 2_000), "", "a" * 3_000 + " " * 500]
    unchunked_ids = sample(vocabulary, texts)
    monkeypatch.setattr(pieces, "CHUNK_BYTES", 300)
    assert (
        sample(vocabulary, texts) == unchunked_ids
        and decode_ids(unchunked_ids, vocabulary) == texts
    )


def test_invalid_ids_and_bytes_decode_to_replacement_characters(vocabulary, library):
    bos_id = library.bos_id()
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids = pa.array(
        [[bos_id], [invalid_byte_id], [-1, None, 10**6]], pa.list_(pa.int32())
    )
    assert decode_ids(ids, vocabulary) == ["", "�", "�" * 3]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary):
    encoded_df = encode_pieces(make_documents(spark, make_edge_case_rows()), vocabulary)
    assert collect_sorted(encoded_df.filter("doc_id IN (1, 2) OR NOT lossless")) == [
        (1, None, True),
        (2, [], True),
    ]
    decoded_df = decode_pieces(encoded_df, vocabulary)
    assert collect_sorted(decoded_df) == sort_rows(make_edge_case_rows())
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_pieces_depend_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    df = make_documents(
        spark, [(doc_id, make_prose(doc_id % 5, 200)) for doc_id in range(20)]
    )
    baseline_rows = collect_sorted(encode_pieces(df.coalesce(1), vocabulary))
    assert collect_sorted(encode_pieces(df.repartition(7), vocabulary)) == baseline_rows
    reseeded_rows = collect_sorted(encode_pieces(df, vocabulary, seed=1))
    assert len({tuple(ids) for _, ids, _ in baseline_rows + reseeded_rows}) == 40


def test_empty_input(spark, vocabulary):
    encoded_df = encode_pieces(make_documents(spark, []), vocabulary)
    assert decode_pieces(encoded_df, vocabulary).collect() == []
