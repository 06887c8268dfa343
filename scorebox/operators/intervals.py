"""Count points in intervals without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from scorebox.operators.frames import union_by_name
from scorebox.operators.joins import join_lookup
from scorebox.operators.ordering import running_totals
from scorebox.storage import materialize

# Tie-break order for events at the same position, which makes both interval bounds inclusive.
_OPENS, _POINT, _CLOSES = 0, 1, 2


def count_points_in_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    points: DataFrame,
    position: str,
    group: str,
) -> DataFrame:
    """Count the points of the same group in each interval, returning ``(key, group, end, n_points, last_point)``.

    Uses a sweep line over each group's points and interval bounds. An interval's count is the running count at
    its end minus that at its start, so the cost scales with the sum of the input sizes rather than their product.
    """
    bounds = {start: _OPENS, end: _CLOSES}
    bound_events = [
        struct(col(name).alias("_at"), lit(kind).alias("_mark"))
        for name, kind in bounds.items()
    ]
    events = union_by_name(
        [
            intervals.select(group, key, inline(array(*bound_events))),
            points.groupBy(group, col(position).alias("_at")).agg(
                count("*").alias("_n"), lit(_POINT).alias("_mark")
            ),
        ]
    )
    cumulative = running_totals(
        materialize(events, "marks"),
        {"_seen": col("_n")},
        ["_at", "_mark", key],
        [group],
    )
    counts = (
        cumulative.filter(col("_mark") != _POINT)
        .groupBy(key, group)
        .agg(
            F.max("_at").alias(end),
            F.max("_seen").alias("_seen"),
            (F.max("_seen") - F.min("_seen")).alias("n_points"),
        )
    )
    point_lookup = cumulative.filter(col("_mark") == _POINT).select(
        group, "_seen", "_at"
    )
    last_point = when(col("n_points") > 0, col("_at")).alias("last_point")
    return join_lookup(counts, point_lookup, [group, "_seen"], "left").select(
        key, group, end, "n_points", last_point
    )
