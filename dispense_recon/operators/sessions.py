"""Gap-based sessionization of events.

Events are grouped into time buckets as wide as the session gap. Events in the same bucket always
belong to the same session, so they are pre-aggregated and only the buckets are sorted. Even for a
hot key, the window holds at most one row per bucket in the period.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispense_recon.functions.times import interval_literal, time_bucket


def find_sessions(
    events: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    gap: timedelta,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and session, with `start_ts`, `end_ts`, `events` and the summed columns.

    Args:
        timestamp_col: Name of the event timestamp column.
        gap: Minimum time between consecutive events that starts a new session.
    """
    buckets_df = events.groupBy(
        *key_cols, time_bucket(timestamp_col, gap).alias("_cell")
    ).agg(
        F.min(timestamp_col).alias("first_ts"),
        F.max(timestamp_col).alias("last_ts"),
        F.expr("count(*) AS events"),
        *(F.sum(column).alias(column) for column in sums),
    )
    window = Window.partitionBy(*key_cols).orderBy("_cell")
    continues_session = F.col("first_ts") < F.lag("last_ts").over(
        window
    ) + interval_literal(gap)
    return (
        buckets_df.withColumn(
            "_opening_ts", F.when(continues_session, None).otherwise(F.col("first_ts"))
        )
        .withColumn("start_ts", F.max("_opening_ts").over(window))
        .groupBy(*key_cols, "start_ts")
        .agg(
            F.max("last_ts").alias("end_ts"),
            *(F.sum(column).alias(column) for column in ("events", *sums)),
        )
    )


def join_session_events(
    sessions: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    gap: timedelta,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Left-join sessions to events with the same key between `start_ts` and `end_ts` plus `grace`.

    Both bounds are inclusive. The join key includes the time bucket, so a long session is spread
    across many tasks. A session yields one null-padded row for each bucket with no matching event.
    """
    extended_df = sessions.withColumn(
        "_until", F.col("end_ts") + interval_literal(grace)
    )
    buckets = F.sequence(time_bucket("start_ts", gap), time_bucket("_until", gap))
    session_buckets_df = extended_df.withColumn("_cell", F.explode(buckets))
    aliases = {column: f"_event_{column}" for column in (*key_cols, "_cell")}
    bucketed_events_df = events.withColumn(
        "_cell", time_bucket(timestamp_col, gap)
    ).withColumnsRenamed(aliases)
    keys_match_sql = " AND ".join(
        f"{column} = {alias}" for column, alias in aliases.items()
    )
    condition = F.expr(
        f"{keys_match_sql} AND {timestamp_col} BETWEEN start_ts AND _until"
    )
    return session_buckets_df.join(bucketed_events_df, condition, "left").drop(
        "_until", "_cell", *aliases.values()
    )
