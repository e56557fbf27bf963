"""Reusable DataFrame operators the analyses are built from."""

from roadlens.operators.filters import exclude_values, filter_equals, matching
from roadlens.operators.ranking import global_ranks, rank_band, top_k, top_per_group
from roadlens.operators.aggregates import (
    count_by,
    credited_sum,
    distinct_count,
    pair_counts,
)
from roadlens.operators.joins import join_per_key, keep_top_values, keys_present_in_all
from roadlens.operators.versions import latest_versions, merge_versions
from roadlens.operators.quantiles import nearest_rank_select
from roadlens.operators.sampling import sample_by_key
from roadlens.operators.components import connected_components

__all__ = [
    "exclude_values",
    "filter_equals",
    "matching",
    "global_ranks",
    "rank_band",
    "top_k",
    "top_per_group",
    "count_by",
    "credited_sum",
    "distinct_count",
    "pair_counts",
    "join_per_key",
    "keep_top_values",
    "keys_present_in_all",
    "latest_versions",
    "merge_versions",
    "nearest_rank_select",
    "sample_by_key",
    "connected_components",
]
