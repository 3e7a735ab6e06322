"""Generic DataFrame operators; none of them knows a column of the warehouse."""

from ridgeline.operators.analytics import (
    band,
    compare_to_group_mean,
    compare_to_previous,
    cumulative_truncated_mean,
    measure_by,
    rank_at_most,
    running_total,
    share_of_total,
    top_n,
)
from ridgeline.operators.dedup import dedup_latest
from ridgeline.operators.keys import dense_surrogate_key
from ridgeline.operators.versions import current_versions, derive_validity, next_in_group

__all__ = [
    "band",
    "compare_to_group_mean",
    "compare_to_previous",
    "cumulative_truncated_mean",
    "current_versions",
    "dedup_latest",
    "dense_surrogate_key",
    "derive_validity",
    "measure_by",
    "next_in_group",
    "rank_at_most",
    "running_total",
    "share_of_total",
    "top_n",
]
