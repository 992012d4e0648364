"""PII detection with weak supervision, using only built-in DataFrame operations.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Votes are aggregated over the corpus, and :mod:`specsift.llm.label_model` fits one classifier per
PII kind from the counts. The classifier is evaluated as a column expression.

Document text is never shuffled; only candidate offsets and votes are.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    get,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from specsift.functions.expressions import first_match
from specsift.llm.label_model import fit_classifier
from specsift.llm.pii_kinds import PII_KINDS, PiiKind, any_of
from specsift.llm.survivors import row_key
from specsift.llm.text import null_to_empty
from specsift.sources.storage import write_scratch_table

_CONTEXT_CHARS = 32
# Context keywords suggesting that the following number or code is not PII.
_NON_PII_CUES = (
    "order invoice version isbn sku serial part commit sha checksum hash uuid"
)
# Matches placeholder values that repeat a single digit or word.
_PLACEHOLDER = r"\A\W*+(?:(\d)(?:\W*+\1)++|(\p{L}++)(?: \2)++)\z"


def detect_pii(documents: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans sorted by start and then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, the
    classifier's ``probability``, and ``is_base``. Well-formed candidates of base kinds are always
    included and may overlap across kinds. Other candidates are included if their probability
    exceeds 0.5 and they overlap neither a base span nor an earlier candidate above that threshold.

    Text is not truncated, and null or empty text has no spans. Duplicate rows get the same spans
    and count once in training. Rows that share only an id (including null) are separate documents.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    candidates_df = write_scratch_table(label_candidates(documents, kinds))
    scored_df = candidates_df.withColumns(
        {
            "probability": _fit_probability_column(candidates_df),
            "is_base": get(lit([kind.is_base for kind in kinds]), "kind"),
        }
    )
    is_well_formed = col("votes")[0] > 0
    is_likely = col("probability") > 0.5
    accepted_df = scored_df.filter(
        when(col("is_base"), is_well_formed).otherwise(is_likely)
    )
    kind_name = get(lit([kind.name for kind in kinds]), "kind").alias("kind")
    span = struct(kind_name, "start", "end", "probability", "is_base").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "kind", span)))["span"]
    spans_df = (
        _drop_overlapping_spans(accepted_df)
        .groupBy("row")
        .agg(sorted_spans.alias("spans"))
    )
    joined_df = documents.select(row_key().alias("row")).join(spans_df, "row", "left")
    return joined_df.select("row.doc_id", coalesce("spans", array()).alias("spans"))


def label_candidates(
    documents: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Extract candidate spans and apply the labelers to them.

    Returns ``row``, ``kind`` (an index), ``start``, ``end``, ``votes`` and ``traits`` (features).
    """
    match, before, after = (
        col(f"found.{field}") for field in ("match", "before", "after")
    )
    matches_df = _find_matches(documents, kinds).select(
        "row",
        "kind",
        "number",
        length(before).alias("skipped"),
        match.alias("match"),
        right(before, lit(_CONTEXT_CHARS)).alias("before"),
        left(after, lit(_CONTEXT_CHARS)).alias("after"),
    )
    votes = first_match(
        ((col("kind") == i, _labeler_votes(kind)) for i, kind in enumerate(kinds)), None
    )
    votes_df = matches_df.withColumns(
        {"length": length("match"), "votes": votes, "traits": _candidate_features()}
    )
    match_window = Window.partitionBy("row", "kind").orderBy("number")
    return (
        votes_df.drop("match", "before", "after")
        .distinct()
        .withColumn("end", F.sum(col("skipped") + col("length")).over(match_window))
        .withColumn("start", col("end") - col("length"))
        .select("row", "kind", "start", "end", "votes", "traits")
    )


def _find_matches(documents: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return matches with ``before`` and ``after`` context, up to adjacent same-kind matches."""
    text = col("text")
    flag_cols = {
        regex: f"has_{i}"
        for i, regex in enumerate(dict.fromkeys(k.needs for k in kinds))
    }
    flagged_df = documents.select(
        row_key().alias("row"), null_to_empty("text").alias("text")
    ).withColumns(
        {
            name: text.rlike(regex) if regex else lit(True)
            for regex, name in flag_cols.items()
        }
    )
    matches = (
        when(col(flag_cols[kind.needs]), regexp_extract_all(text, lit(kind.pattern), 0))
        for kind in kinds
    )
    splits = (
        (col("kind") == i, split(text, kind.pattern)) for i, kind in enumerate(kinds)
    )
    with_context = arrays_zip("match", "before", "after")
    return (
        flagged_df.select(
            "row", "text", posexplode(array(*matches)).alias("kind", "match")
        )
        .filter(size("match") > 0)
        .withColumn("before", first_match(splits, None))
        .withColumn("after", F.slice("before", 2, size("match")))
        .select("row", "kind", posexplode(with_context).alias("number", "found"))
        .filter(isnotnull("found.match"))
    )


def _labeler_votes(kind: PiiKind) -> Column:
    """Return each labeler's vote on ``match``: 1 (PII), -1 (not PII) or 0 (abstain)."""
    match, before = col("match"), col("before")

    def vote(positive: Column | bool, negative: Column | bool = False) -> Column:
        return when(lit(positive), 1).when(lit(negative), -1).otherwise(0)

    def is_preceded_by(cues: str) -> Column | bool:
        return bool(cues) and before.rlike(
            rf"(?iu)(?<!\p{{L}}){any_of(cues)}(?!\p{{L}})"
        )

    return array(
        vote(kind.is_well_formed(match), True) if kind.is_well_formed else lit(0),
        vote(False, match.rlike(_PLACEHOLDER)),
        vote(bool(kind.known_start) and match.rlike(rf"(?iu)\A(?:{kind.known_start})")),
        vote(bool(kind.known_end) and match.rlike(rf"(?iu)(?:{kind.known_end})\z")),
        vote(is_preceded_by(kind.cues), is_preceded_by(_NON_PII_CUES)),
    )


def _candidate_features() -> Column:
    """Return the boolean features that the classifier uses in addition to the votes."""
    return array(
        col("match").rlike(r"\W"),
        col("before").rlike(r"""[:="'] ?\z"""),
        col("before").rlike(r"(?:\A|[.!?] |\n)\z"),
        col("after").rlike(r"\A ?\p{N}"),
    )


def _fit_probability_column(candidates_df: DataFrame) -> Column:
    """Fit one classifier per kind and return a column with each candidate's PII probability."""
    # Safe to collect: five votes and four features allow only a few thousand patterns per kind.
    pattern_counts = sorted(
        candidates_df.groupBy("kind", "votes", "traits").count().collect()
    )
    votes = col("votes")
    features = concat(
        array(lit(True)),
        transform(votes, lambda vote: vote > 0),
        transform(votes, lambda vote: vote < 0),
        "traits",
    )
    weight_cases = []
    for kind in sorted({row.kind for row in pattern_counts}):
        columns = zip(*(row[1:] for row in pattern_counts if row.kind == kind))
        kind_weights = fit_classifier(*map(np.array, columns))
        weight_cases.append((col("kind") == kind, lit(kind_weights.tolist())))
    weights = first_match(weight_cases, array().cast("array<double>"))
    terms = zip_with(
        features, weights, lambda feature, weight: feature.cast("double") * weight
    )
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    asc_window = Window.partitionBy("row").orderBy("start", "kind")
    max_prev_end = F.max("end").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.partitionBy("row").orderBy(desc("start"))
    next_base_start = F.min(when(col("is_base"), col("start"))).over(desc_window)
    overlaps = (col("start") < max_prev_end) | (next_base_start < col("end"))
    flagged_df = spans_df.withColumn("overlaps", overlaps.eqNullSafe(True))
    return flagged_df.filter(col("is_base") | ~col("overlaps"))
