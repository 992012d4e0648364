"""Resample sources to target mixture weights, using only built-in DataFrame operations.

Word counts are summed per source, and the weights are converted to per-source sampling rates. Each
document is emitted floor(rate) times, plus once more if a random draw seeded by its ID falls below
the fractional part of the rate.

A few long documents can push a sample far from its target. Each source therefore evaluates several
seeds in a single aggregation and keeps the one closest to the target.

The source table stays distributed, so it scales to one source per web host. Documents are never
partitioned by source: rates are attached with a broadcast join while that table is small, and with
a salted join otherwise.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from specsift.llm.numbering import with_row_number
from specsift.llm.text import word_count
from specsift.operators import skew
from specsift.sources.storage import ScratchTable, write_scratch_table

# Takes one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""
    _validate_weights([*weights.values(), default])
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_idx = (col("number") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_idx).alias(
            "weight"
        )
        return with_row_number(sources, asc_nulls_last("source")).select(
            *sources.columns, weight
        )

    return assign_weights


@dataclass(frozen=True)
class SourceMixer:
    """Resamples documents with the columns ``doc_id``, ``text`` and ``source`` to a target mix.

    The word budget is ``share`` times the corpus word count, allocated to sources by weight. No
    source is repeated more than ``max_repeats`` times; any shortfall is redistributed to the other
    sources, also by weight.

    Each source keeps the best of ``attempts`` samples, with ties going to the first. This reduces
    the typical error by roughly a factor of ``attempts``, but biases the sampling probability of a
    document that makes up much of its source. With one attempt, all draws are independent.

    A null source is treated like any other. Null text has zero words, and texts are counted in full
    regardless of length. A source with no words or zero weight has a rate of zero. Duplicate rows
    all count, and rows with the same ID, including null, share the same draw. Empty input produces
    empty output. The result depends on ``seed``, but not on row order or partitioning.
    """

    weighting: Weighting
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    attempts: int = 32

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 0:
            raise ValueError("share and max_repeats must not be negative")
        if self.attempts < 1:
            raise ValueError("attempts must be positive")

    def plan(self, documents: DataFrame) -> DataFrame:
        """Compute the sampling plan for each row. Other input columns are ignored.

        Returns ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of its source,
        the words ``taken`` from it, its ``copies`` and its ``source``.
        """
        word_counts = write_scratch_table(_document_word_counts(documents))
        plan_df = self._with_copies(word_counts, self._rates(word_counts))
        return plan_df.select(
            "document.doc_id",
            "document.size",
            "source_size",
            "target",
            (col("copies") * col("document.size")).alias("taken"),
            "copies",
            "document.source",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Emit each row as many times as :meth:`plan` specifies, with all columns unchanged."""
        word_counts = ScratchTable(_document_word_counts(documents))
        plan_df = self._with_copies(documents, self._rates(word_counts.rows))
        word_counts.release()
        repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
        return plan_df.select("document", repeats).select("document.*")

    def _targets(self, word_counts: DataFrame) -> ScratchTable:
        totals = ScratchTable(
            word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = ScratchTable(self.weighting(totals.rows), words=F.sum("source_size"))
        capacity = col("source_size") * self.max_repeats
        words_per_weight = _solve_words_per_weight(
            sources.rows, capacity, self.share * (sources.totals["words"] or 0)
        )
        target = least(capacity.cast("double"), col("weight") * words_per_weight)
        rate = coalesce(try_divide(target, "source_size"), lit(0.0))
        columns = (
            _null_safe_source_key(),
            "source_size",
            target.alias("target"),
            rate.alias("rate"),
        )
        targets = _materialize_sources(sources.rows.select(*columns))
        totals.release()
        sources.release()
        return targets

    def _rates(self, word_counts: DataFrame) -> ScratchTable:
        """Return each source's ``target``, ``rate`` and the ``attempt`` closest to the target."""

        def score_attempt(attempt: Column) -> Column:
            actual = F.sum(self._copies(attempt) * col("document.size"))
            return struct(
                F.abs(actual - col("target")).alias("miss"), attempt.alias("attempt")
            )

        targets = self._targets(word_counts)
        scores = array(
            *(score_attempt(lit(attempt)) for attempt in range(self.attempts))
        )
        by_source = _join_sources(word_counts, targets).groupBy(*targets.rows.columns)
        rates = _materialize_sources(
            by_source.agg(array_min(scores)["attempt"].alias("attempt"))
        )
        targets.release()
        return rates

    def _with_copies(self, documents: DataFrame, rates: ScratchTable) -> DataFrame:
        return _join_sources(documents, rates).withColumn(
            "copies", self._copies(col("attempt"))
        )

    def _copies(self, attempt: Column) -> Column:
        hashed = xxhash64(lit(self.seed), attempt, "document.doc_id")
        draw = shiftrightunsigned(hashed, 64 - _RANDOM_BITS) / 2.0**_RANDOM_BITS
        return floor("rate") + (draw < col("rate") - floor("rate")).cast("bigint")


def _materialize_sources(sources: DataFrame) -> ScratchTable:
    """Materialize one row per source and estimate the broadcast size in ``bytes``."""
    return ScratchTable(
        sources, bytes=F.sum(coalesce(octet_length("key.source"), lit(0)) + 64)
    )


def _join_sources(documents: DataFrame, sources: ScratchTable) -> DataFrame:
    """Join each row, as a ``document`` struct, to its source from :func:`_materialize_sources`."""
    keyed = documents.select(struct("*").alias("document"), _null_safe_source_key())
    if (sources.totals["bytes"] or 0) <= skew.BROADCAST_BYTES:
        return keyed.join(broadcast(sources.rows), "key")
    return skew.skew_aware_lookup(
        keyed, sources.rows, ["key"], salt_by=["document.doc_id"]
    )


def _document_word_counts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", word_count("text").alias("size"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that nulls match in a join."""
    return struct("source").alias("key")


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the words per unit of weight that fill the budget, capping each source at its capacity.

    Each iteration redistributes the budget left by capped sources, so the value never decreases.
    """
    words_per_weight = 0.0
    weighted = sources.filter(col("weight") > 0)
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        capped_words, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative ones")
