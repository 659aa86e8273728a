"""Domain-free table operators: filters, joins, aggregates, rankings and set operations."""

from crashlens.operators.aggregates import (
    count_distinct_rows,
    count_rows,
    distinct_values,
    group_count,
    group_count_multi,
    group_sum,
)
from crashlens.operators.filters import (
    derive_total,
    drop_columns,
    drop_null_rows,
    filter_above,
    filter_all,
    filter_any_contains,
    filter_contains,
    filter_equals,
    filter_in,
    filter_label_above,
    filter_non_numeric,
    filter_not_equals,
    filter_not_in,
    project_columns,
)
from crashlens.operators.joins import count_pairs, filter_by_top_values, join_inner, join_multiway
from crashlens.operators.ranking import (
    most_frequent_per_group,
    number_within_group,
    rank_slice,
    ranking_order,
    sort_by_measure,
    top_k_by_key,
    top_k_by_measure,
    top_k_per_group,
    top_one,
)
from crashlens.operators.setops import except_distinct

__all__ = [
    "count_distinct_rows",
    "count_pairs",
    "count_rows",
    "derive_total",
    "distinct_values",
    "drop_columns",
    "drop_null_rows",
    "except_distinct",
    "filter_above",
    "filter_all",
    "filter_any_contains",
    "filter_by_top_values",
    "filter_contains",
    "filter_equals",
    "filter_in",
    "filter_label_above",
    "filter_non_numeric",
    "filter_not_equals",
    "filter_not_in",
    "group_count",
    "group_count_multi",
    "group_sum",
    "join_inner",
    "join_multiway",
    "most_frequent_per_group",
    "number_within_group",
    "project_columns",
    "rank_slice",
    "ranking_order",
    "sort_by_measure",
    "top_k_by_key",
    "top_k_by_measure",
    "top_k_per_group",
    "top_one",
]
