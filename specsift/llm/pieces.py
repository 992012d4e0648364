"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Implements subword regularization (Kudo, 2018): forward filtering and backward sampling over the
lattice select a segmentation with probability proportional to the product of its piece
probabilities. Sampling is seeded by the row key and text offset, so results do not depend on
partitioning, batching or retries. Neither encoding nor decoding requires a shuffle.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from specsift.llm.batches import CHUNK_BYTES, Batches, map_chunks
from specsift.llm.lattice import Lattice, Vocabulary, splitmix64

_DECODE_BATCH_SIZE = 256


def encode_pieces(
    documents: DataFrame, vocabulary: Vocabulary, seed: int = 0, sharpness: float = 1.0
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``piece_ids`` and a ``lossless`` round-trip flag.

    Probabilities are raised to the power ``sharpness``: 0 samples segmentations uniformly, and
    large values approach the most likely one. Use a different ``seed`` for each epoch.

    Text is neither normalized nor truncated. Null text yields null and empty text an empty array.
    Rows with the same id (including null) and the same text get the same pieces. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """

    def encode(chunks: Batches) -> Batches:
        for chunk in chunks:
            texts, seeds = chunk["text"].to_pylist(), chunk["seed"].to_numpy().view(
                np.uint64
            )
            ids = sample_ids(texts, seeds, vocabulary, sharpness)
            lossless = [
                decoded == text
                for decoded, text in zip(decode_ids(ids, vocabulary), texts)
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "piece_ids": ids,
                "lossless": lossless,
            }
            yield pa.record_batch(columns)

    seeded_df = documents.select(
        "doc_id", "text", xxhash64(lit(seed), "doc_id").alias("seed")
    )
    schema = f"{_id_column_ddl(documents)}, piece_ids array<int>, lossless boolean"
    return map_chunks(seeded_df, "text", encode, schema)


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Null arrays decode to null, and control pieces produce no text. Invalid ids and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                texts = pa.array(
                    decode_ids(chunk["piece_ids"], vocabulary), pa.string()
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    ids_df = encoded_df.select("doc_id", "piece_ids")
    return ids_df.mapInArrow(decode, f"{_id_column_ddl(encoded_df)}, text string")


def sample_ids(
    texts: list[str | None], seeds: np.ndarray, vocabulary: Vocabulary, sharpness: float
) -> pa.ListArray:
    """Sample one segmentation per text, deterministically from its unsigned 64-bit seed."""
    encoded = [(vocabulary.prefix + text).encode() if text else b"" for text in texts]
    text_starts = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.may_cut[data[:-1], data[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)

    sampled_ids = [np.empty(0, np.int32)]
    totals = np.zeros(len(texts), np.int64)
    # Process segments in chunks to bound the lattice size for very long texts.
    chunk_bounds = np.searchsorted(
        boundaries, [*range(0, len(data), 2 * CHUNK_BYTES), len(data)]
    )
    for first, last in pairwise(np.unique(chunk_bounds)):
        offsets = boundaries[first : last + 1]
        starts = boundaries[first:last]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        raw_segments = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
        segments = raw_segments.dictionary_encode()
        text_idx = np.searchsorted(text_starts, starts, "right") - 1
        positions = (starts - text_starts[text_idx]).astype(np.uint64)
        ids, counts = Lattice(
            segments.dictionary, vocabulary, sharpness
        ).sample_backward(
            segments.indices.to_numpy(), seeds[text_idx] ^ splitmix64(positions)
        )
        ids, widths = vocabulary.with_byte_fallback(ids)
        np.add.at(
            totals,
            text_idx,
            np.add.reduceat(widths, counts.cumsum() - counts, dtype=np.int64),
        )
        sampled_ids.append(ids)
    list_offsets = pa.array(np.append(0, totals.cumsum()), pa.int32())
    null_mask = pa.array([text is None for text in texts], pa.bool_())
    return pa.ListArray.from_arrays(
        list_offsets, np.concatenate(sampled_ids), mask=null_mask
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> list[str | None]:
    """Decode each list of piece ids to text."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_valid = (flat_ids >= 0) & (flat_ids < vocabulary.size)
    piece_bytes = vocabulary.spellings.take(
        np.where(is_valid, flat_ids, vocabulary.size)
    )
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
    )
    return [
        (
            None
            if utf8 is None
            else utf8.decode(errors="replace").removeprefix(vocabulary.prefix)
        )
        for utf8 in joined.to_pylist()
    ]


def _id_column_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
