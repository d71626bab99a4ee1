"""Pressing: how often a team presses, and how often it then wins the ball back.

A pressure succeeds if the same team recovers the ball in the same match within the next few values of
``event_index``. Each recovery is exploded to the preceding indexes at which a pressure would count as successful.
This turns a range join into an equi-join and distributes each match's rows across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    when,
)

from matchlake.functions.football import (
    BALL_RECOVERY,
    PRESS_WINDOW_EVENTS,
    PRESSURE,
    clock_millis,
    is_type,
)
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import percent, rounded_ratio, total
from matchlake.operators.skew import skewed_join

PRESS_KEY = ["match_id", "team", "press_index"]


def _preceding_indexes(within_events: int) -> Column:
    index = col("event_index").cast("bigint")
    return array(*(index - offset for offset in range(1, within_events + 1)))


def _is_valid_recovery() -> Column:
    return is_type(BALL_RECOVERY) & all_not_null("match_id", "team", "event_index")


def _with_success(
    pressures: DataFrame, events: DataFrame, within_events: int
) -> DataFrame:
    """Add a boolean ``success`` column to rows keyed by match, team and ``press_index``."""
    success_keys = (
        events.filter(_is_valid_recovery())
        .select(
            "match_id",
            "team",
            explode(_preceding_indexes(within_events)).alias("press_index"),
        )
        .distinct()
        .withColumn("success", lit(True))
    )
    return pressures.join(success_keys, PRESS_KEY, "left").fillna({"success": False})


def pressure_success(
    events: DataFrame, within_events: int = PRESS_WINDOW_EVENTS
) -> DataFrame:
    """Return each pressure with a ``success`` flag of 1 or 0. A null match, team or index gives 0."""
    pressures = events.filter(is_type(PRESSURE)).withColumnRenamed(
        "event_index", "press_index"
    )
    return _with_success(pressures, events, within_events).select(
        "event_id", *PRESS_KEY, col("success").cast("int")
    )


def events_by_press_index(
    events: DataFrame, within_events: int = PRESS_WINDOW_EVENTS
) -> DataFrame:
    """Key pressures and recoveries by ``press_index``.

    Pressures keep their own index and are flagged as ``pressed``. Recoveries are exploded to the preceding
    ``within_events`` indexes.
    """
    own_index = array(col("event_index").cast("bigint"))
    indexes = when(is_type(PRESSURE), own_index).otherwise(
        _preceding_indexes(within_events)
    )
    pressing_events = events.filter(is_type(PRESSURE) | _is_valid_recovery())
    return pressing_events.select(
        "*", is_type(PRESSURE).alias("pressed"), explode(indexes).alias("press_index")
    )


def team_match_pressing(
    events: DataFrame, within_events: int = PRESS_WINDOW_EVENTS
) -> DataFrame:
    """Count total and successful pressures per match and team in a single scan, without a join."""
    per_index = (
        events_by_press_index(events, within_events)
        .groupBy(*PRESS_KEY)
        .agg(
            count_if("pressed").alias("pressures"),
            bool_or(~col("pressed")).alias("rewarded"),
        )
    )
    return (
        per_index.filter(col("pressures") > 0)
        .groupBy("match_id", "team")
        .agg(
            F.sum("pressures").alias("pressures"),
            total(when(col("rewarded"), col("pressures"))).alias(
                "successful_pressures"
            ),
        )
    )


def pressing_sums(per_match: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``team_match_pressing`` output by team and the ``by`` columns."""
    return per_match.groupBy(*by, "team").agg(
        count("match_id").alias("matches"),
        F.sum("pressures").alias("total_pressures"),
        count("*").alias("sides"),
        F.sum("successful_pressures").alias("successes"),
    )


def pressing_kpis(sums: DataFrame) -> DataFrame:
    """Derive the pressing KPIs from ``pressing_sums`` output."""
    rates = {
        "avg_pressures_per_match": rounded_ratio("total_pressures", "sides", 1),
        "press_success_rate_pct": percent("successes", "total_pressures"),
    }
    return sums.withColumns(rates).drop("sides", "successes")


def pooled_pressing(per_match: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute pressing KPIs from ``team_match_pressing`` output, grouped by team and the ``by`` columns."""
    return pressing_kpis(pressing_sums(per_match, by))


def team_pressing_stats(
    events: DataFrame, within_events: int = PRESS_WINDOW_EVENTS
) -> DataFrame:
    """Compute each team's pressing KPIs over the matches in which it pressed. The success rate is pooled."""
    return pooled_pressing(team_match_pressing(events, within_events))


def _timed_pressures(events: DataFrame, within_millis: int) -> DataFrame:
    """Count pressures by ``PRESS_KEY`` and ``timed``, which flags a later recovery within ``within_millis``.

    Match time is bucketed into blocks of ``within_millis``, so a matching recovery is either in the rest of the
    pressure's block or in the next block up to the same offset. Each case is a running maximum of recovery
    indexes, over a window partition with at most one row per millisecond of the block.
    """
    millis = col("millis")
    index = col("event_index")
    blocks_back = when(is_type(PRESSURE), array(lit(0))).otherwise(
        array(lit(0), lit(1))
    )
    recovery_index = when(is_type(BALL_RECOVERY), index)
    bucketed = events.withColumn("blocks_back", explode(blocks_back)).withColumns(
        {
            "block": floor(millis / within_millis) - col("blocks_back"),
            "offset": millis % within_millis,
        }
    )
    time_key = ["match_id", "team", "match_period", "block", "offset"]
    per_offset = bucketed.groupBy(*time_key).agg(
        F.max(when(col("blocks_back") == 0, recovery_index)).alias("in_this_block"),
        F.max(when(col("blocks_back") == 1, recovery_index)).alias("in_next_block"),
    )
    block_window = Window.partitionBy(*time_key[:-1])
    last_recovery = greatest(
        F.max("in_this_block").over(block_window.orderBy(desc("offset"))),
        F.max("in_next_block").over(block_window.orderBy("offset")),
    )
    pressures = bucketed.filter(is_type(PRESSURE)).select(
        *time_key, index.alias("press_index"), "event_id"
    )
    joined = skewed_join(
        pressures,
        per_offset.select(*time_key, last_recovery.alias("answer")),
        time_key,
        "event_id",
    )
    recovered_in_time = (col("answer") > col("press_index")).eqNullSafe(True)
    return joined.groupBy(*PRESS_KEY, recovered_in_time.alias("timed")).agg(
        count("*").alias("pressures")
    )


def timed_pressing_success(
    events: DataFrame,
    within_millis: int = 5000,
    within_events: int = PRESS_WINDOW_EVENTS,
) -> DataFrame:
    """Compare time-based and index-based pressing success per team, including their overlap."""
    valid_events = events.withColumn("millis", clock_millis()).filter(
        is_type(PRESSURE, BALL_RECOVERY)
        & all_not_null("match_id", "team", "match_period", "event_index", "millis")
    )

    def sum_pressures_if(condition: Column) -> Column:
        return total(when(condition, col("pressures")))

    return (
        _with_success(
            _timed_pressures(valid_events, within_millis), valid_events, within_events
        )
        .groupBy("team")
        .agg(
            F.sum("pressures").alias("pressures"),
            sum_pressures_if(col("timed")).alias("timed_successes"),
            sum_pressures_if(col("success")).alias("index_successes"),
            sum_pressures_if(col("timed") & col("success")).alias("both_successes"),
        )
        .withColumn("timed_rate_pct", percent("timed_successes", "pressures"))
    )
