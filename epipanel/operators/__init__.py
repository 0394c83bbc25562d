"""Reusable DataFrame -> DataFrame operators."""

from epipanel.operators.current import case_panel, clean_case_records, latest_per_key
from epipanel.operators.intervals import (
    close_intervals,
    consecutive_periods,
    coverage,
    date_spine,
    expand_intervals,
    merge_overlaps,
    typed_intervals,
)
from epipanel.operators.nearest import nearest_in_group
from epipanel.operators.ranking import rows_at_max, top_k
from epipanel.operators.relational import (
    exclude,
    join_within,
    nest_key,
    restrict_to,
    unwind,
    with_row_index,
)
from epipanel.operators.streaks import (
    first_crossing,
    is_zero,
    runs,
    with_forward_sum,
    with_previous,
    with_run_numbers,
    with_running_sum,
    with_trailing_stats,
)

__all__ = [
    "case_panel",
    "clean_case_records",
    "close_intervals",
    "consecutive_periods",
    "coverage",
    "date_spine",
    "exclude",
    "expand_intervals",
    "first_crossing",
    "is_zero",
    "join_within",
    "latest_per_key",
    "merge_overlaps",
    "nearest_in_group",
    "nest_key",
    "restrict_to",
    "rows_at_max",
    "runs",
    "top_k",
    "typed_intervals",
    "unwind",
    "with_forward_sum",
    "with_previous",
    "with_row_index",
    "with_run_numbers",
    "with_running_sum",
    "with_trailing_stats",
]
