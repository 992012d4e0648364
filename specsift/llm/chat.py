r"""Format the top-ranked branches of reply trees as training text with a loss mask.

A turn is written as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text
is escaped to prevent turn injection: ``<|`` becomes ``<\|``, and ``<\|`` gains another backslash,
so the escaping is reversible. Roles are percent-encoded.

Paths are selected without the message text, which is then shuffled once, to the task that formats
its tree. Very large trees are first joined to their paths per message to avoid skew, and no row
holds more than one part of a very long conversation.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

from specsift.functions.expressions import bind_once
from specsift.llm.numbering import with_row_number
from specsift.llm.reply_trees import find_best_paths, message_key
from specsift.llm.text import null_to_empty
from specsift.operators.skew import broadcast_if_small, find_hot_keys, with_slice_counts
from specsift.sources.storage import ScratchTable

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Maximum turns per output row. Longer conversations are split across multiple rows.
PART_TURNS = 1024

_TURN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
_PAGE_CHARS = 1024


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format each of the top ``branches`` paths of every tree as a conversation.

    Takes ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``; see
    :func:`~specsift.llm.reply_trees.find_best_paths` for ranking and malformed trees. Returns
    ``conv_id``, ``branch``, ``score``, the formatted ``text``, and ``loss_spans``: the ``start``
    and exclusive ``end``, in code points, of each assistant text in it. ``part`` is the zero-based
    index among the conversation's ``parts``; see :data:`PART_TURNS`.

    Null roles and texts become empty strings, and texts are never truncated. Duplicate ids resolve
    to the smallest (role, text). A null ``conv_id`` is treated as a regular key. Other columns are
    ignored, and empty input produces empty output.
    """
    return _format_paths(find_best_paths(messages, branches), messages)


def format_dialogues(turns: DataFrame) -> DataFrame:
    """Like :func:`format_reply_trees`, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row is treated as a reply to the previous one, so all rows are kept, including duplicates.
    Rows are ordered by ``turn`` (nulls last), then by role and text.
    """
    turns = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    turns = _flag_tied_turns(turns)
    is_tied = col("tied")
    # Role and text are only needed to order and distinguish rows with the same turn number.
    digest = unhex(sha2(concat(url_encode("role"), lit("\n"), "text"), 256))
    content_key = struct("turn", when(is_tied, digest).alias("digest")).alias("content")
    sort_keys = turns.select(
        "conv_id", content_key, when(is_tied, struct("role", "text")).alias("tie")
    )
    numbered = with_row_number(
        sort_keys, "conv_id", asc_nulls_last("content.turn"), "tie"
    )
    # A conversation's first row becomes a root because its parent id is outside the conversation.
    chain = numbered.selectExpr(
        "*", "number AS message_id", "number - 1 AS parent_id", "0 AS score"
    )
    paths = find_best_paths(chain).join(
        chain.select("message_id", "content"), "message_id"
    )
    return _format_paths(
        paths.withColumn("message_id", col("content")),
        turns.withColumn("message_id", content_key),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into its original turns, as ``array<struct<role, text>>``."""

    def decode_turn(role: Column, text: Column) -> Column:
        return struct(url_decode(role).alias("role"), _unescape(text).alias("text"))

    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN), group) for group in (1, 2)
    )
    return zip_with(roles, texts, decode_turn)


def masked_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each span in a loss mask."""

    def extract_span(pages: Column, span: Column) -> Column:
        first, last = (
            floor(span[bound] / _PAGE_CHARS).cast("int") for bound in ("start", "end")
        )
        page_text = array_join(F.slice(pages, first + 1, last - first + 1), "")
        offset = span["start"] % _PAGE_CHARS
        length = span["end"] - span["start"]
        return _unescape(
            substring(page_text, (offset + 1).cast("int"), length.cast("int"))
        )

    # Indexing by code point scans from the start, so split long text into fixed-size pages first.
    paged = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return bind_once(
        paged,
        lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
    )


def _format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    content = struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    contents = messages.select("conv_id", "message_id", content.alias("said"))
    hot_keys = ScratchTable(find_hot_keys(contents, ["conv_id"]), trees=count("*"))
    if not hot_keys.totals["trees"]:
        hot_keys.release()
        return _format_turns(_join_by_tree(paths, contents))
    sides = [
        with_slice_counts(side, ["conv_id"], hot_keys.rows)
        for side in (paths, contents)
    ]
    by_tree = _join_by_tree(
        *(side.filter("_slices = 1").drop("_slices") for side in sides)
    )
    by_message = _join_by_message(
        *(side.filter("_slices > 1").drop("_slices") for side in sides)
    )
    return _format_turns(by_tree).unionByName(_format_turns(by_message))


def _join_by_tree(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach message contents to paths, partitioned by tree so formatting needs no new shuffle."""
    combined = paths.unionByName(contents, allowMissingColumns=True).repartition(
        "conv_id"
    )
    content = F.min("said").over(Window.partitionBy("conv_id", "message_id"))
    return combined.withColumn("said", content).filter(isnotnull("branch"))


def _join_by_message(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join message contents to paths on the message key, distributing each tree across tasks."""
    deduplicated = contents.groupBy(message_key().alias("node")).agg(
        F.min("said").alias("said")
    )
    return paths.withColumn("node", message_key()).join(deduplicated, "node")


def _format_turns(path_messages: DataFrame) -> DataFrame:
    header = concat(lit(TURN_START), url_encode("said.role"), lit("\n"))
    turns = path_messages.select(
        "conv_id",
        "branch",
        "score",
        "position",
        floor(col("position") / PART_TURNS).alias("part"),
        ceil(col("length") / PART_TURNS).alias("parts"),
        when(col("said.role") == TRAINED_ROLE, F.length(header)).alias("loss_from"),
        concat(header, _escape(col("said.text")), lit(TURN_END)).alias("turn"),
    )
    part_window = Window.partitionBy("conv_id", "branch", "part", "parts").orderBy(
        "position"
    )
    span = struct(
        (col("end") - F.length("turn") + col("loss_from")).alias("start"),
        (col("end") - len(TURN_END)).alias("end"),
    )
    spans = collect_list(when(isnotnull("loss_from"), span))
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return (
        turns.withColumn("end", F.sum(F.length("turn")).over(part_window))
        .groupBy("conv_id", "branch", "score", "part", "parts")
        .agg(
            array_join(sorted_turns["turn"], "").alias("text"),
            sort_array(spans).alias("loss_spans"),
        )
    )


def _flag_tied_turns(turns: DataFrame) -> DataFrame:
    """Add ``tied``, which is true for all rows with a duplicate (``conv_id``, ``turn``) key."""
    hashed = turns.withColumn("slot", xxhash64("conv_id", "turn"))
    duplicate_keys = hashed.groupBy("slot").count().filter(col("count") > 1)
    ties = ScratchTable(duplicate_keys, slots=count("*"))
    if not ties.totals["slots"]:
        ties.release()
        # A literal lets the optimizer prune the text column until the formatting step.
        return turns.withColumn("tied", lit(False))
    joined = hashed.join(
        broadcast_if_small(ties.rows, 16 * ties.totals["slots"]), "slot", "left"
    )
    return joined.select(*turns.columns, isnotnull("count").alias("tied"))


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")
