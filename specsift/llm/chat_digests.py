"""Compute counts and checksums of formatted conversations by parsing them back into turns."""

import hashlib
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from specsift.llm.batches import Batches, map_chunks
from specsift.llm.chat import masked_texts, parse_turns

_PATH_KEYS = ("conv_id", "branch")
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = {"turns_sha256": "turns", "loss_sha256": "trained"}
_OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Return one digest row per conversation, for comparison with its source or another format.

    ``turns_sha256`` covers the role and the text of every turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the original texts under the loss mask. A digest cannot
    be computed in parallel, so the parts of a very long conversation are hashed sequentially.
    """
    lines = transform(
        "parsed", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = (
        formatted.withColumn("parsed", parse_turns("text"))
        .withColumn("trained", array_join(masked_texts("text", "loss_spans"), ""))
        .select(
            *_PATH_KEYS,
            "part",
            "parts",
            "trained",
            array_join(lines, "").alias("turns"),
            size("parsed").cast("bigint").alias("n_turns"),
            length("trained").cast("bigint").alias("loss_chars"),
            length("text").cast("bigint").alias("formatted_chars"),
        )
    )
    digests = {name: sha2(text_col, 256) for name, text_col in _DIGEST_COLUMNS.items()}
    single_part = (
        parts.where("parts = 1").withColumns(digests).select(*_OUTPUT_COLUMNS, "branch")
    )
    aggregate = partial(_aggregate_parts, schema=to_arrow_schema(single_part.schema))
    sorted_parts = (
        parts.where("parts > 1")
        .repartition(*_PATH_KEYS)
        .sortWithinPartitions(*_PATH_KEYS, "part")
    )
    return single_part.union(
        map_chunks(sorted_parts, "turns", aggregate, single_part.schema)
    )


def _aggregate_parts(chunks: Batches, schema: pa.Schema) -> Batches:
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for path_key, parts in groupby(rows, itemgetter(*_PATH_KEYS)):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_COLUMNS
        }
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, text_col in _DIGEST_COLUMNS.items():
                digests[name].update(part[text_col].encode())
        hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_PATH_KEYS, path_key)) | counts | hex_digests], schema
        )
