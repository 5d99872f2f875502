"""Generic DataFrame operators: cleaning, survivorship, lookups, keys, merges."""

from dimsmith.operators.aggregates import (
    any_flag,
    best_row_per_key,
    dedupe_by_key,
    distinct_rows,
    sort_key,
)
from dimsmith.operators.joins import (
    join_order_lines,
    lookup_junk_key,
    lookup_key_or_default,
    lookup_key_required,
)
from dimsmith.operators.keys import assign_surrogate_keys, high_water_mark
from dimsmith.operators.merge import (
    MergeError,
    MergeResult,
    merge_changes,
    merge_fact_snapshot,
    merge_insert_only,
    merge_junk_dimension,
    merge_scd1,
    merge_scd1_soft_delete,
    merge_scd2,
)

__all__ = [
    "MergeError",
    "MergeResult",
    "any_flag",
    "assign_surrogate_keys",
    "best_row_per_key",
    "dedupe_by_key",
    "distinct_rows",
    "high_water_mark",
    "join_order_lines",
    "lookup_junk_key",
    "lookup_key_or_default",
    "lookup_key_required",
    "merge_changes",
    "merge_fact_snapshot",
    "merge_insert_only",
    "merge_junk_dimension",
    "merge_scd1",
    "merge_scd1_soft_delete",
    "merge_scd2",
    "sort_key",
]
