"""Cleaning pipeline outputs: one for accepted records and one for those rejected by either check."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, nullif, when

from specsift.plans.outcomes import ACCEPTED, OUTCOMES
from specsift.sources.endpoints import Endpoint, Folder, publish_by_route
from specsift.sources.storage import join_path

_LOG = logging.getLogger(__name__)

ACCEPTED_SCHEMA = (
    "record_id bigint, sent_at timestamp_ntz, listing_key string, payload string"
)
REJECTED_SCHEMA = f"{ACCEPTED_SCHEMA}, reject_reason string, raw_payload string"


class OutcomeStats(NamedTuple):
    """Message count and ID range for one outcome in a batch. IDs are ``None`` if the count is 0."""

    outcome: str
    messages: int
    first_record_id: int | None
    last_record_id: int | None


def select_accepted(envelopes: DataFrame) -> DataFrame:
    """Select the rows for the accepted output, each with its listing key and nested JSON."""
    return envelopes.filter(col("outcome") == ACCEPTED).drop("outcome", "raw_payload")


def select_rejected(envelopes: DataFrame) -> DataFrame:
    """Select the rows for the rejected output, each with its reject reason and original payload."""
    rejected = envelopes.filter(col("outcome") != ACCEPTED)
    return rejected.withColumnRenamed("outcome", "reject_reason")


def select_combined_output(envelopes: DataFrame) -> DataFrame:
    """Return both outputs in a single schema, with a null ``reject_reason`` for accepted rows."""
    with_reasons = envelopes.withColumn("outcome", nullif("outcome", lit(ACCEPTED)))
    return with_reasons.withColumnRenamed("outcome", "reject_reason")


def publish_envelopes(
    envelopes: DataFrame,
    accepted_route: Column,
    endpoints: Sequence[Endpoint],
    batch_id: str,
    replace: bool = False,
) -> list[OutcomeStats]:
    """Publish accepted rows to the endpoint at index ``accepted_route`` and rejects to the last one.

    Outcome metrics are collected during the write, then logged and returned.
    """
    observation = Observation()
    observed = envelopes.observe(observation, *map(_outcome_stats_expr, OUTCOMES))
    route = when(isnull("reject_reason"), accepted_route).otherwise(len(endpoints) - 1)
    publish_by_route(
        select_combined_output(observed), route, endpoints, batch_id, replace
    )
    outcome_stats = [
        OutcomeStats(outcome, *values) for outcome, values in observation.get.items()
    ]
    counts = {stats.outcome: stats.messages for stats in outcome_stats}
    all_rejected = any(counts.values()) and not counts[ACCEPTED]
    _LOG.log(
        logging.WARNING if all_rejected else logging.INFO,
        "batch %s: %s",
        batch_id,
        counts,
    )
    return outcome_stats


def to_envelopes(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the accepted and rejected outputs back into envelopes."""
    return accepted.withColumn("outcome", lit(ACCEPTED)).unionByName(
        rejected.withColumnRenamed("reject_reason", "outcome"), allowMissingColumns=True
    )


def destination() -> Column:
    """Return the name of an envelope's output: ``accepted`` or ``rejected``."""
    return when(col("outcome") == ACCEPTED, "accepted").otherwise("rejected")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a bounded micro-batch for reuse within the context. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Outputs:
    """The output endpoints of a cleaning job."""

    accepted: Endpoint
    rejected: Endpoint

    @classmethod
    def below(cls, output_dir: str) -> Outputs:
        """Create outputs for the ``accepted`` and ``rejected`` subdirectories of ``output_dir``."""
        return cls(
            Folder(join_path(output_dir, "accepted")),
            Folder(join_path(output_dir, "rejected")),
        )

    def publish(
        self, envelopes: DataFrame, batch_id: str, replace: bool = False
    ) -> list[OutcomeStats]:
        """Write both outputs in one cleaning pass. See :meth:`Folder.take` for existing batches."""
        endpoints = [self.accepted, self.rejected]
        return publish_envelopes(envelopes, lit(0), endpoints, batch_id, replace)

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Read envelopes from both output directories. ``extra_columns`` are DDL column definitions."""
        return to_envelopes(
            self.accepted.read_written(
                spark, ", ".join([ACCEPTED_SCHEMA, *extra_columns])
            ),
            self.rejected.read_written(
                spark, ", ".join([REJECTED_SCHEMA, *extra_columns])
            ),
        )


def _outcome_stats_expr(outcome: str) -> Column:
    id_expr = f"IF(outcome = '{outcome}', record_id, NULL)"
    return expr(
        f"struct(count({id_expr}), min({id_expr}), max({id_expr})) AS {outcome}"
    )
