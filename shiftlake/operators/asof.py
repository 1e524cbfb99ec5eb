"""As-of join: match each event to the version of its key that was valid at the event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.merge import union_all
from shiftlake.operators.running import split_into_counted_chunks, running_max


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    valid_from: str,
) -> DataFrame:
    """Join each event to the attributes of the latest version that starts at or before it.

    A null ``valid_from`` means an unbounded start. Events that precede every version are dropped.
    Both tables are unioned into one timeline and the latest version is forward-filled, so the cost
    is linear even for a key with many events and many versions.
    """
    value_columns = [
        name for name in versions.columns if name not in {*keys, valid_from}
    ]
    timeline = union_all(
        [
            events.withColumns({"_time": F.col(event_time), "_is_event": F.lit(True)}),
            versions.select(
                *keys,
                F.col(valid_from).alias("_time"),
                F.lit(False).alias("_is_event"),
                F.struct(valid_from, *value_columns).alias("_version"),
            ),
        ]
    )
    ordered = split_into_counted_chunks(timeline, keys, ["_time", "_is_event"])
    forward_filled = ordered.scan(_valid=running_max(F.col("_version"))).result()
    return forward_filled.filter(
        F.col("_is_event") & F.col("_valid").isNotNull()
    ).select(*events.columns, *(f"_valid.{name}" for name in value_columns))
