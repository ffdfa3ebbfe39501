"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it is evaluated inside the JVM and, where Spark supports it,
inside whole-stage generated code.
"""

from rollcall.functions.arrays import (
    bounded_prepend,
    count_positive,
    idle_run,
    runs_to_dense,
    empty_int_array,
    first_positive_position,
    leading_positive_run,
    prefix_any,
    prefix_sum,
    shift_newest_first,
)
from rollcall.functions.dates import day_number, from_day_number, midnight_after, utc_date

__all__ = [
    "bounded_prepend",
    "count_positive",
    "idle_run",
    "runs_to_dense",
    "empty_int_array",
    "first_positive_position",
    "leading_positive_run",
    "prefix_any",
    "prefix_sum",
    "shift_newest_first",
    "day_number",
    "from_day_number",
    "midnight_after",
    "utc_date",
]
