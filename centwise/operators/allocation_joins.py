"""An independent implementation of the standard allocation, for cross-checking the main one.

It shares neither its plan nor its expressions with :func:`~centwise.operators.allocation.allocate`:
it uses aggregates and joins instead of windows, salts hot keys, and applies remainders with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, monotonically_increasing_id, when

from centwise.functions.money import wide_weighted_share
from centwise.operators.skew import skew_aware_join
from centwise.schemas import EVENTS
from centwise.sources.scratch import materialize

_APPLY_REMAINDERS_SQL = """
WITH remainders AS (
    SELECT group_no, max(total_value) - sum(share) AS remainder
    FROM {ledger}
    WHERE share IS NOT NULL
    GROUP BY group_no
    HAVING remainder != 0
), receivers AS (
    SELECT group_no, min(struct(-abs(share), event_time, id, weight, line)).line AS line
    FROM {ledger}
    WHERE line IS NOT NULL
    GROUP BY group_no
), bookings AS (
    SELECT line, remainder FROM receivers JOIN remainders USING (group_no)
)
SELECT id, event_time, group_no, weight, coalesce(share + remainder, share) AS value
FROM {ledger} LEFT JOIN bookings USING (line)
WHERE line IS NOT NULL
UNION ALL
SELECT id, event_time, group_no, weight, share FROM {ledger} WHERE line IS NULL
"""


def allocate_by_joins(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every event whose group is in ``totals``, with its allocated ``value``.

    The shares are first materialized to a scratch table, where rows with their group's largest
    absolute share get a ``line`` id. Remainders are then joined on that id, which is unique even
    among duplicate rows and cannot be skewed. All other rows are final and need no further sort
    or shuffle.
    """

    def share_expr(weight_col: str) -> Column:
        return wide_weighted_share(
            col("total_value"), col(weight_col), col("weight_sum")
        )

    weight_stats = events.groupBy("group_no").agg(
        F.sum("weight").alias("weight_sum"),
        F.min("weight").alias("_least"),
        F.max("weight").alias("_greatest"),
    )
    max_abs_share = greatest(
        F.abs(share_expr("_least")), F.abs(share_expr("_greatest"))
    )
    per_group = weight_stats.join(totals, "group_no").select(
        "group_no", "total_value", "weight_sum", max_abs_share.alias("_largest")
    )
    shares = skew_aware_join(
        events, materialize(per_group, "divisors"), ["group_no"]
    ).select(
        *EVENTS.names, "total_value", "_largest", share_expr("weight").alias("share")
    )
    line_id = when(F.abs("share") == col("_largest"), monotonically_increasing_id())
    ledger = shares.withColumn("line", line_id).drop("_largest")
    return events.sparkSession.sql(
        _APPLY_REMAINDERS_SQL, ledger=materialize(ledger, "ledger")
    )
