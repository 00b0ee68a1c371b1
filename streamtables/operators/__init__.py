"""Reusable DataFrame operators over keyed records."""

from streamtables.operators.aggregates import (
    count_by_key,
    count_current_values,
    latest_by_key,
    last_by_key,
)
from streamtables.operators.fold import fold_by_key
from streamtables.operators.observe import peek, topic_metrics
from streamtables.operators.running import running_aggregates
from streamtables.operators.transforms import (
    delimited_field,
    filter_allowed,
    filter_contains,
    filter_threshold,
    flat_map_values,
    map_values,
    select_key,
)

__all__ = [
    "count_by_key",
    "latest_by_key",
    "last_by_key",
    "count_current_values",
    "running_aggregates",
    "fold_by_key",
    "peek",
    "topic_metrics",
    "filter_contains",
    "filter_allowed",
    "filter_threshold",
    "map_values",
    "flat_map_values",
    "select_key",
    "delimited_field",
]
