"""Built-in jobs.

Each job takes a Spark session and the folder containing the input tables, and returns a DataFrame.
Jobs that write output also accept an ``output_dir``, which defaults to a new subfolder of the
session's shared folder.
"""

from specsift.jobs.audits.accuracy import brand_rule_accuracy
from specsift.jobs.audits.packed_lists import expansion_overwrites, lost_tokens
from specsift.jobs.audits.renames import suggest_field_renames
from specsift.jobs.audits.rule_changes import rule_change_impact
from specsift.jobs.audits.spellings import (
    label_conflicts,
    rule_usage,
    unresolved_values_top,
)
from specsift.jobs.audits.suggestions import (
    suggest_brand_aliases,
    suggest_capture_rules,
)
from specsift.jobs.catalog.history import fill_specs_from_history, listing_spec_history
from specsift.jobs.catalog.listings import (
    latest_listings,
    spec_facets,
    typed_listing_table,
)
from specsift.jobs.catalog.prices import best_offers, daily_brand_prices
from specsift.jobs.catalog.products import product_clusters, product_master
from specsift.jobs.catalog.trust import shop_trust_scores
from specsift.jobs.cleaning.backfill import backfill_rule_change
from specsift.jobs.cleaning.batch import (
    clean_drive_listings,
    clean_listings,
    sink_accepted,
    sink_rejected,
)
from specsift.jobs.cleaning.dead_letters import dead_letter_triage, replay_dead_letters
from specsift.jobs.cleaning.store import (
    audit_stored_listings,
    encode_records,
    reconcile_store,
    upsert_listing_store,
)
from specsift.jobs.learning.brands import learn_brand_labels
from specsift.jobs.learning.from_specs import (
    learn_expected_price,
    learn_missing_category,
)
from specsift.jobs.learning.matching import learn_product_match
from specsift.jobs.quality.coverage import (
    field_coverage,
    field_coverage_drops,
    unknown_fields,
)
from specsift.jobs.quality.feed import (
    late_messages,
    outcomes_by_shop_day,
    review_sample,
    stale_listings,
    url_variants,
)
from specsift.jobs.quality.plausibility import price_outliers, spec_consistency
from specsift.jobs.quality.sketches import (
    approx_distinct_listings,
    approx_hot_keys,
    approx_spec_quantiles,
)
from specsift.jobs.stages.decoding import decode_records, hash_key
from specsift.jobs.stages.display_values import (
    norm_label_spellings,
    norm_measures,
    norm_port_counts,
    norm_presentation,
    norm_stand_features,
)
from specsift.jobs.stages.reshaping import (
    expand_lines,
    expand_lists,
    expand_payloads,
    nest_fields,
    nest_payloads,
)
from specsift.jobs.stages.resolution import (
    capture_value,
    match_label,
    normalize_record,
    resolve_field,
)
from specsift.jobs.stages.validation import (
    quarantine_errors,
    require_fields,
    require_k_of_n,
    route_records,
)
from specsift.streaming.batch_reports import stream_batch_reports
from specsift.streaming.cleaning import (
    clean_listings_restart,
    clean_listings_stream,
    clean_mixed_topics_stream,
)
from specsift.streaming.first_seen import stream_drop_resent, stream_new_listings
from specsift.streaming.monitoring import stream_crawl_sessions, stream_outcome_windows
from specsift.streaming.price_changes import stream_price_changes
from specsift.streaming.recovery import stream_reject_recovery
from specsift.streaming.store import upsert_listing_store_stream

__all__ = [
    "approx_distinct_listings",
    "approx_hot_keys",
    "approx_spec_quantiles",
    "audit_stored_listings",
    "backfill_rule_change",
    "best_offers",
    "brand_rule_accuracy",
    "capture_value",
    "clean_drive_listings",
    "clean_listings",
    "clean_listings_restart",
    "clean_listings_stream",
    "clean_mixed_topics_stream",
    "daily_brand_prices",
    "dead_letter_triage",
    "decode_records",
    "encode_records",
    "expand_lines",
    "expand_lists",
    "expand_payloads",
    "expansion_overwrites",
    "field_coverage",
    "field_coverage_drops",
    "fill_specs_from_history",
    "hash_key",
    "label_conflicts",
    "late_messages",
    "latest_listings",
    "learn_brand_labels",
    "learn_expected_price",
    "learn_missing_category",
    "learn_product_match",
    "listing_spec_history",
    "lost_tokens",
    "match_label",
    "nest_fields",
    "nest_payloads",
    "norm_label_spellings",
    "norm_measures",
    "norm_port_counts",
    "norm_presentation",
    "norm_stand_features",
    "normalize_record",
    "outcomes_by_shop_day",
    "price_outliers",
    "product_clusters",
    "product_master",
    "quarantine_errors",
    "reconcile_store",
    "replay_dead_letters",
    "require_fields",
    "require_k_of_n",
    "resolve_field",
    "review_sample",
    "route_records",
    "rule_change_impact",
    "rule_usage",
    "shop_trust_scores",
    "sink_accepted",
    "sink_rejected",
    "spec_consistency",
    "spec_facets",
    "stale_listings",
    "stream_batch_reports",
    "stream_crawl_sessions",
    "stream_drop_resent",
    "stream_new_listings",
    "stream_outcome_windows",
    "stream_price_changes",
    "stream_reject_recovery",
    "suggest_brand_aliases",
    "suggest_capture_rules",
    "suggest_field_renames",
    "typed_listing_table",
    "unknown_fields",
    "unresolved_values_top",
    "upsert_listing_store",
    "upsert_listing_store_stream",
    "url_variants",
]
