"""Exact deduplication by deterministic block IDs, using only built-in DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer ID (the
``name`` column). Adjacent IDs are then paired and assigned new IDs in the same way, halving each
sequence until one ID remains. This is the doubling algorithm of Karp, Miller and Rosenberg (1972).
Two texts end up with the same ID at the same level if and only if they are equal: hashes are used
only to partition values, never to test them for equality.

Text is shuffled once, as blocks, so long documents do not cause task skew. Later levels shuffle
only integers, and only for documents long enough to reach those levels.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from specsift.llm.survivors import row_key, select_retained_documents
from specsift.llm.text import ascii_lower
from specsift.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    with_slice_counts,
)
from specsift.sources.storage import ScratchTable, write_scratch_table

BLOCK_BYTES = 1024
# Blocks that occur more often than this are hot keys and are salted across several slices.
SLICE_BLOCKS = 500
# Values are sorted within shards. An ID combines the shard number with the rank in that shard.
_NUM_SHARDS = 1 << 24
_RANK_BITS = 32


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose ``text`` is identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest ID in its group),
    ``group_size``, ``kept``, and ``row``, its :func:`~specsift.llm.survivors.row_key`.

    Null text is treated as empty. Texts are compared in full, regardless of length. Exactly one row
    per group is kept, even if that row is duplicated; duplicates count towards ``group_size``. Rows
    with the same ID but different text are separate documents. A null ID sorts below all others.
    Other columns are ignored, and empty input produces empty output.
    """
    text_ids = assign_text_ids(documents, block_bytes)
    groups = text_ids.groupBy("level", "name", "_slices").agg(
        F.max("row").alias("keeper"), F.sum("copies").alias("group_size")
    )
    members = salted_join(text_ids, groups, ["level", "name"])
    return members.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("row") == col("keeper")) & (col("copy") == 1)).alias("kept"),
        "row",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return select_retained_documents(
        documents, find_exact_duplicates(documents, block_bytes)
    )


def assign_text_ids(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the text ID (``level``, ``name``) and number of ``copies`` of each distinct ``row``.

    ``_slices`` is the number of tasks to spread the rows of a text ID across. It is computed once,
    at the block level, since a pair cannot be more frequent than either of its halves.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks = _split_into_blocks(documents, block_bytes)
    values_df = with_slice_counts(
        blocks, ["value"], find_hot_keys(blocks, ["value"], SLICE_BLOCKS)
    )
    levels, finished_dfs = [], []
    while not levels or levels[-1].totals["unfinished"]:
        levels.append(_assign_value_ids(values_df))
        ids_df = _merge_slice_ids(levels[-1])
        finished_dfs.append(
            ids_df.filter("length = 1").withColumn("level", lit(len(finished_dfs)))
        )
        values_df = _adjacent_pairs(ids_df.filter("length > 1"))
    text_ids = write_scratch_table(
        reduce(DataFrame.unionByName, finished_dfs)
        .groupBy("row", "level", "name", "_slices")
        .agg(F.sum("copies").alias("copies"))
    )
    for level in levels:
        level.release()
    return text_ids


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``length`` blocks, one per row. Empty text yields one empty block."""
    utf8 = ascii_lower("text").cast("binary")
    texts = documents.select(row_key().alias("row"), utf8.alias("utf8"))
    num_blocks = greatest(ceil(length("utf8") / block_bytes), lit(1)).cast("int")
    return texts.withColumn(
        "position", explode(sequence(lit(0), num_blocks - 1))
    ).select(
        "row",
        lit(1).cast("bigint").alias("copies"),
        num_blocks.alias("length"),
        "position",
        substring("utf8", col("position") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
    )


def _assign_value_ids(values_df: DataFrame) -> ScratchTable:
    """Replace each value with an ID. A salted value gets one ID and one ``witness`` per slice."""
    salt = pmod(xxhash64("row", "position"), col("_slices"))
    sharded = values_df.withColumn(
        "shard", pmod(xxhash64("value", salt), lit(_NUM_SHARDS))
    )
    shard_window = Window.partitionBy("shard").orderBy("value")
    is_first_occurrence = rank().over(shard_window) == row_number().over(shard_window)
    ids_df = sharded.withColumns(
        {
            "name": shiftleft("shard", _RANK_BITS) + dense_rank().over(shard_window),
            "witness": when((col("_slices") > 1) & is_first_occurrence, col("value")),
        }
    )
    return ScratchTable(
        ids_df.drop("shard", "value"),
        unfinished=count_if(col("length") > 1),
        witnesses=count("witness"),
    )


def _merge_slice_ids(level: ScratchTable) -> DataFrame:
    """Replace the per-slice IDs of each salted value with their minimum."""
    ids_df = level.rows.drop("witness")
    if not level.totals["witnesses"]:
        return ids_df
    id_map = level.rows.filter(col("witness").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("witness")).alias("agreed")
    )
    joined = ids_df.join(
        broadcast_if_small(id_map, 16 * level.totals["witnesses"]), "name", "left"
    )
    return joined.withColumn("name", coalesce("agreed", "name")).drop("agreed")


def _adjacent_pairs(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs into the next level's values, padding odd-length sequences with null."""
    is_left = col("position") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    return ids_df.groupBy(
        "row",
        shiftright(col("length") + 1, 1).alias("length"),
        shiftright("position", 1).alias("position"),
    ).agg(
        pair.alias("value"),
        F.sum(when(is_left, col("copies"))).alias("copies"),
        F.min("_slices").alias("_slices"),
    )
