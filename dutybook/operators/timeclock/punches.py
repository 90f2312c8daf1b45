"""Punch events, each with a shift id, an employee id, ``is_in``, and ``at`` in microseconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.operators.running import preceding_max, add_window_measures

PUNCH_KEY_COLUMNS = ["shift_id", "employee_id"]


def find_unclosed_punches(punches: DataFrame, timeout_us: int) -> DataFrame:
    """Return the distinct in-punches not followed by a matching out-punch within ``timeout_us``.

    A window in descending time order tracks the next out-punch for each in-punch. This avoids a
    many-to-many join between in-punches and out-punches when ids are heavily reused.
    """
    punch_time, is_in = F.col("at"), F.col("is_in")
    negated_out = preceding_max(F.when(~is_in, -punch_time))
    windowed_df = add_window_measures(
        punches, PUNCH_KEY_COLUMNS, [punch_time.desc(), is_in], negated_out=negated_out
    )
    is_closed = -F.col("negated_out") <= punch_time + timeout_us
    return (
        windowed_df.filter(is_in & ~is_closed.eqNullSafe(True))
        .select(*punches.columns)
        .distinct()
    )
