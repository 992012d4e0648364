"""Rule-driven cleaning of scraped product listings on Apache Spark.

:class:`Cleaner` is the core API, and :mod:`specsift.jobs` contains the jobs built on it.
"""

from specsift.plans.cleaner import Cleaner
from specsift.plans.outputs import Outputs
from specsift.rules.checks import all_of, any_of, at_least
from specsift.rules.record_types import DISPLAY, DRIVE, RecordType
from specsift.rules.rule_set import RuleSet, starter_display_rules
from specsift.sources.endpoints import Folder, Topic, endpoint
from specsift.sources.saved_tables import read_saved
from specsift.sources.tables import read_rules
from specsift.streaming.cleaning import start_cleaning
from specsift.streaming.runner import StreamJob

__all__ = [
    "DISPLAY",
    "DRIVE",
    "Cleaner",
    "Folder",
    "Outputs",
    "RecordType",
    "RuleSet",
    "StreamJob",
    "Topic",
    "all_of",
    "any_of",
    "at_least",
    "endpoint",
    "read_rules",
    "read_saved",
    "start_cleaning",
    "starter_display_rules",
]
