"""Join events to the state that was current when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_current_state(events: DataFrame, states: DataFrame, key: str, at: str) -> DataFrame:
    """Each state and each event, with ``state`` holding the last row of ``states`` up to it.

    Both frames have ``key`` and ``at``; a state that begins when an event happens already counts for it. State rows
    have nulls in the columns of ``events`` and events before the first state have a null ``state``. One sorted
    pass serves each key, so no event meets more than one state. A key's rows share a task: add up
    events by day or month first where a key may have many.
    """
    begun = states.select(key, at, F.struct(*states.columns).alias("state"))
    both = begun.unionByName(events, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy(at, F.col("state").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("state", F.last("state", ignorenulls=True).over(w))
