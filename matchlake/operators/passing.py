"""Passing metrics: volume, completion, chance creation, direction and pass networks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    when,
)

from matchlake.functions import measures, pitch
from matchlake.functions.football import (
    PROGRESSIVE_YARDS,
    REGULAR_PASSER_MIN_PASSES,
    is_completed,
)
from matchlake.functions.frames import aggregate_by_team_and_overall, all_not_null
from matchlake.functions.numeric import (
    decimals_to_doubles,
    percent,
    rounded_ratio,
    total,
)
from matchlake.operators.players import main_positions
from matchlake.operators.skew import with_group_summary
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.schemas import PLAYER_COLUMNS

LENGTH_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def pass_conditions(progressive_yards: float = PROGRESSIVE_YARDS) -> dict[str, Column]:
    """Return the predicate for each passing KPI. Any long pass counts as progressive, regardless of direction."""
    return {
        "total_passes": lit(True),
        "completed_passes": is_completed(),
        "through_balls": col("pass_through_ball"),
        "switches": col("pass_switch"),
        "progressive_passes": col("pass_length") > progressive_yards,
    }


def _pass_counts(progressive_yards: float = PROGRESSIVE_YARDS) -> list[Column]:
    return [
        count_if(condition).alias(name)
        for name, condition in pass_conditions(progressive_yards).items()
    ]


def completion_rate() -> Column:
    """Return ``completed_passes`` as a rounded percentage of ``total_passes``."""
    return percent("completed_passes", "total_passes").alias("completion_rate_pct")


def passing_sums(
    passes: DataFrame,
    progressive_yards: float = PROGRESSIVE_YARDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the additive inputs to the passing KPIs. ``measured_passes`` counts passes with a non-null length."""
    length_aggs = [
        F.sum("pass_length").alias("yards"),
        count("pass_length").alias("measured_passes"),
    ]
    return passes.groupBy(*by, *PLAYER_COLUMNS).agg(
        *_pass_counts(progressive_yards), *length_aggs
    )


def passing_kpis(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the passing KPIs from the output of ``passing_sums``."""
    return sums.select(
        *by,
        *PLAYER_COLUMNS,
        "total_passes",
        "completed_passes",
        completion_rate(),
        rounded_ratio("yards", "measured_passes", 1).alias("avg_pass_length"),
        "through_balls",
        "switches",
        "progressive_passes",
    )


def player_passing_stats(
    passes: DataFrame,
    progressive_yards: float = PROGRESSIVE_YARDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the passing KPIs grouped by player and the ``by`` columns."""
    return passing_kpis(passing_sums(passes, progressive_yards, by), by)


def chance_creators(passing_stats: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return players with at least one key pass, using through balls as a proxy for key passes."""
    return passing_stats.filter(col("through_balls") > 0).select(
        *keep,
        *PLAYER_COLUMNS,
        col("through_balls").alias("key_passes"),
        "total_passes",
        percent("through_balls", "total_passes", 2).alias("key_pass_rate_pct"),
    )


def qualified_passers(
    passing_stats: DataFrame, min_passes: int = REGULAR_PASSER_MIN_PASSES
) -> DataFrame:
    """Filter to players with enough passes for a meaningful completion rate."""
    return passing_stats.filter(col("total_passes") >= min_passes)


def pass_completion_pct(passing_stats: DataFrame) -> DataFrame:
    """Compute the volume-weighted completion rate per team and overall."""
    return aggregate_by_team_and_overall(
        passing_stats,
        total("total_passes").alias("total_passes"),
        total("completed_passes").alias("completed_passes"),
        measures.pass_completion_pct(),
    )


def pass_length_quantiles(passes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate pass length quantiles per team and overall, using mergeable sketches."""
    lengths = passes.filter(all_not_null("pass_length")).select(
        "team", col("pass_length").cast("double")
    )
    quantiles = percentile_approx(
        "pass_length", list(LENGTH_QUANTILES.values()), int(1 / rank_error)
    )
    return aggregate_by_team_and_overall(
        lengths,
        count("pass_length").alias("pass_count"),
        *(
            get(quantiles, index).alias(name)
            for index, name in enumerate(LENGTH_QUANTILES)
        ),
    )


def _start_locations(events: DataFrame) -> DataFrame:
    return decimals_to_doubles(
        events.filter(all_not_null("location_x", "location_y")).select(
            "event_id", "location_x", "location_y"
        )
    )


def located_passes(passes: DataFrame, events: DataFrame) -> DataFrame:
    """Return passes with a non-null start location (joined from events), length and angle, all cast to double."""
    measured_passes = passes.filter(all_not_null("pass_length", "pass_angle"))
    return decimals_to_doubles(measured_passes).join(
        _start_locations(events), "event_id"
    )


def goalward_passes(
    passes: DataFrame, events: DataFrame, progressive_yards: float = PROGRESSIVE_YARDS
) -> DataFrame:
    """Count each player's passes that reduce the distance to goal, alongside long passes in any direction."""
    gain = pitch.distance_to_goal(pitch.location()) - pitch.distance_to_goal(
        pitch.pass_end()
    )
    return (
        located_passes(passes, events)
        .withColumn("gain", gain.cast("decimal(18,2)"))
        .groupBy(*PLAYER_COLUMNS)
        .agg(
            count("*").alias("located_passes"),
            count_if(col("pass_length") > progressive_yards).alias("long_passes"),
            count_if(col("gain") > 0).alias("goalward_passes"),
            count_if(col("gain") > progressive_yards).alias("progressive_passes"),
            total(when(is_completed(), col("gain"))).alias("yards_gained"),
        )
    )


def named_passes(passes: DataFrame) -> DataFrame:
    """Return passes with a non-null ``team``, ``passer`` and ``recipient``. Recipients have a name but no id."""
    renamed = passes.withColumnsRenamed(
        {"player_name": "passer", "pass_recipient": "recipient"}
    )
    return renamed.filter(all_not_null("team", "passer", "recipient"))


def pass_network(passes: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate attempts, completions in each direction and mean start location per team, passer and recipient."""
    edges = (
        named_passes(passes)
        .join(_start_locations(events), "event_id", "left")
        .groupBy("team", "passer", "recipient")
        .agg(
            count("*").alias("attempts"),
            count_if(is_completed()).alias("completed"),
            avg("location_x").alias("mean_x"),
            avg("location_y").alias("mean_y"),
        )
    )
    pair_window = Window.partitionBy(
        "team", least("passer", "recipient"), greatest("passer", "recipient")
    )
    outgoing_completed = when(
        col("passer") != col("recipient"), col("completed")
    ).otherwise(0)
    reverse_completed = (
        F.sum("completed").over(pair_window) - outgoing_completed
    ).alias("returned")
    return edges.select(
        "team",
        "passer",
        "recipient",
        "attempts",
        "completed",
        reverse_completed,
        "mean_x",
        "mean_y",
    )


def completion_by_role(
    passes: DataFrame, lineups: DataFrame, min_passes: int = REGULAR_PASSER_MIN_PASSES
) -> DataFrame:
    """Return each qualified passer's completion rate with the median and percentile rank within their position."""
    totals = passes.groupBy("player_id").agg(*_pass_counts())
    passers = checkpoint_to_shared_dir(
        qualified_passers(totals, min_passes)
        .join(main_positions(lineups), "player_id")
        .select("player_id", "main_position", "total_passes", completion_rate())
    )
    # One position may contain a third of all players, so window over its histogram of at most 1,001 rounded rates.
    bin_keys = ["main_position", "completion_rate_pct"]
    position_window = Window.partitionBy("main_position")
    count_below = F.sum("count").over(
        position_window.orderBy("completion_rate_pct")
    ) - col("count")
    median_tenths = percentile(col("completion_rate_pct") * 10, 0.5, col("count")).over(
        position_window
    )
    position_stats = {
        "peers": F.sum("count").over(position_window),
        "role_median_pct": median_tenths / 10,
        "role_percentile": 100 * count_below / F.sum("count").over(position_window),
    }
    histogram = passers.groupBy(*bin_keys).count().withColumns(position_stats)
    return with_group_summary(passers, histogram, bin_keys, "count").drop("count")
