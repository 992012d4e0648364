"""Near-duplicate detection using SimHash, with Golay-code join keys.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so a group of copies
becomes a single node. Distinct fingerprints are bucketed by the keys of :mod:`specsift.llm.golay`,
which have no false negatives, and each candidate pair is verified by its Hamming distance.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64

from specsift.llm.batches import Batches, apply_text_udf
from specsift.llm.golay import GolayKeys
from specsift.llm.linking import (
    TILE_KEYS,
    split_into_tiles,
    merge_roots,
    with_component_min,
)
from specsift.llm.survivors import row_key, select_retained_documents
from specsift.sources.storage import ScratchTable

# A route with this many more fingerprints than expected by chance is split into multiple tiles.
PART_ROWS = 1024
# Tiles are sized from the routes of a 1-in-N sample of fingerprints. The estimate affects no edges.
SIZING_STRIDE = 16
# Most routes have few entries, so they are batched into one shard per this many fingerprints.
_FINGERPRINTS_PER_SHARD = 128
_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_FINGERPRINT_BATCH_SIZE = 4096


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` space-joined words is hashed with XXH64; a shorter text is one shingle. A bit
    is set if it is set in more than half the hashes. Nulls and texts without words return zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), pa.int64(), text
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    its group), ``kept``, and ``row``, its :func:`~specsift.llm.survivors.row_key`.

    Nulls and texts without words have fingerprint zero and are matched like any other. Texts are
    never truncated. Duplicate rows get the same result, and rows that share only an id are separate
    documents. A row with a null id is kept only if its group has no other ids, in which case
    ``component_id`` is null. Other columns are ignored, and empty input produces empty output.
    """
    keys = GolayKeys(max_distance)
    fingerprinted = ScratchTable(
        documents.select(
            row_key().alias("row"), fingerprint("text", shingle_words).alias("node")
        )
    )
    nodes = ScratchTable(
        fingerprinted.rows.select("node").distinct(), count=F.count("*")
    )
    ranked = fingerprinted.rows.withColumn(
        "rank", struct(isnull("row.doc_id").alias("no_id"), "row")
    )
    grouped = with_component_min(
        ranked, _build_similarity_edges(nodes.rows, nodes.totals["count"], keys), "rank"
    )
    fingerprinted.release()
    nodes.release()
    return grouped.select(
        "row.doc_id",
        col("node").alias("fingerprint"),
        col("smallest.row.doc_id").alias("component_id"),
        (col("rank") == col("smallest")).alias("kept"),
        "row",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, with all columns unchanged."""
    return select_retained_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.encode().lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SHINGLE_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _build_similarity_edges(nodes: DataFrame, count: int, keys: GolayKeys) -> DataFrame:
    """Build (``node``, ``other``) edges with the same connectivity as all near-duplicate pairs."""

    def explode_routes(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                fingerprints = (
                    batch["node"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
                )
                yield pa.record_batch(
                    list(keys.routes(fingerprints)), ["route", "node"]
                )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(_filter_colliding_keys(shard, keys), keys)

    entry_schema = "route bigint, node bigint"
    sample = nodes.filter(pmod(xxhash64("node"), lit(SIZING_STRIDE)) == 0)
    estimated_count = (F.count("*") * SIZING_STRIDE).alias("count")
    route_sizes = (
        sample.mapInArrow(explode_routes, entry_schema)
        .groupBy("route")
        .agg(estimated_count)
    )
    part_rows = PART_ROWS + int(2 * keys.route_share * count)
    # Exploding routes multiplies the row count, so repartition the small fingerprint table first.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = nodes.repartition(num_partitions, "node").mapInArrow(
        explode_routes, entry_schema
    )
    shard = pmod(
        xxhash64("route", *TILE_KEYS), lit(count // _FINGERPRINTS_PER_SHARD + 1)
    )
    tiles = split_into_tiles(
        entries, ["route"], "node", route_sizes, part_rows
    ).withColumn("shard", shard)
    return tiles.groupBy("shard").applyInArrow(
        build_shard_edges, "node bigint, other bigint"
    )


def _filter_colliding_keys(shard: pa.Table, keys: GolayKeys) -> pa.Table:
    """Return a shard's entries for each ``key`` that has more than one, sorted by key and tile."""
    key, entry = keys.keys(shard["route"].to_numpy(), shard["node"].to_numpy())
    _, bucket, bucket_sizes = np.unique(key, return_inverse=True, return_counts=True)
    has_collision = bucket_sizes[bucket] > 1
    keyed = shard.take(entry[has_collision]).append_column(
        "key", pa.array(key[has_collision])
    )
    return keyed.sort_by([(name, "ascending") for name in ("key", *TILE_KEYS, "high")])


def _verify_candidate_pairs(shard: pa.Table, keys: GolayKeys) -> pa.Table:
    """Compare candidate pairs, vectorized across keys and tiles, and return a spanning forest."""
    key = shard["key"].to_numpy()
    node = shard["node"].to_numpy()
    unique_nodes, node_index = np.unique(node, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    entry, (candidate, end) = np.arange(len(shard)), _get_candidate_ranges(shard)
    while (pending := candidate < end).any():
        entry = entry[pending]
        candidate = candidate[pending]
        end = end[pending]
        is_match = (
            np.bitwise_count((node[entry] ^ node[candidate]).view(np.uint64))
            <= keys.max_distance
        )
        is_new_edge = is_match & (
            roots[node_index[entry]] != roots[node_index[candidate]]
        )
        if is_new_edge.any():
            left = entry[is_new_edge]
            right = candidate[is_new_edge]
            is_canonical = keys.meeting_keys(node[left], node[right]) == key[left]
            merge_roots(
                roots, node_index[left[is_canonical]], node_index[right[is_canonical]]
            )
        candidate = candidate + 1
    non_root = roots != np.arange(len(unique_nodes))
    return pa.table(
        {"node": unique_nodes[non_root], "other": unique_nodes[roots[non_root]]}
    )


def _get_candidate_ranges(sorted_entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each entry's candidates within the sorted tiles."""
    key, low_part, high_part, high = (
        sorted_entries[name].to_numpy() for name in ("key", *TILE_KEYS, "high")
    )
    boundaries = [
        np.diff(column, prepend=-1) != 0 for column in (key, low_part, high_part)
    ]
    tile_id = np.cumsum(np.any(boundaries, axis=0))
    side_id = 2 * tile_id + high
    next_side_start = np.searchsorted(side_id, side_id, "right")
    start = np.where(low_part == high_part, np.arange(len(key)) + 1, next_side_start)
    return start, np.searchsorted(tile_id, tile_id, "right")
