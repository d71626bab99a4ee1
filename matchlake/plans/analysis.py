"""Advanced analytics for matches, seasons, players and event sequences."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.numeric import decimals_to_doubles
from matchlake.operators import (
    game_states,
    matches,
    pagerank,
    passing,
    players,
    plus_minus,
    pressing,
    replays,
    seasons,
    sequences,
    shooting,
    zones,
)
from matchlake.runtime import new_scratch_dir
from matchlake.sources.feeds import EVENT_FEED, get_first_deliveries
from matchlake.sources.inputs import Inputs
from matchlake.sources.store import Store


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's shooting, passing, pressing and players used in every match."""
    data = Inputs(spark, data_dir)
    totals = matches.team_match_totals(
        data.shots, data.passes, data.events, data.lineups
    )
    return decimals_to_doubles(matches.match_report(data.matches, totals))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's final score with the goals recorded in its shots."""
    data = Inputs(spark, data_dir)
    return matches.score_reconciliation(data.matches, data.shots, data.events)


def xg_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's cumulative xG and goals by minute for each match."""
    return decimals_to_doubles(matches.xg_timeline(Inputs(spark, data_dir).shots))


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact home win, draw and away win probabilities implied by each match's shots."""
    data = Inputs(spark, data_dir)
    return matches.expected_points(data.matches, data.shots)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table for every competition and season, with xG for and against."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(seasons.league_table(data.matches, data.shots))


def season_simulation(
    spark: SparkSession, data_dir: str, times: int = 10_000
) -> DataFrame:
    """Simulate each season from shot xG to estimate each team's title probability and how lucky its standing was."""
    data = Inputs(spark, data_dir)
    return replays.season_simulation(data.matches, data.shots, times)


def team_form(spark: SparkSession, data_dir: str, last: int = 5) -> DataFrame:
    """Compute each team's rolling average goals and xG over its most recent matches, after every match."""
    data = Inputs(spark, data_dir)
    return seasons.team_form(data.matches, data.shots, last)


def season_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shooting, passing and pressing by team, with season and competition subtotals and a grand total."""
    data = Inputs(spark, data_dir)
    totals = matches.team_match_totals(data.shots, data.passes, data.events)
    return decimals_to_doubles(seasons.season_kpi_rollup(data.matches, totals))


def team_strength_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each team's xG margin, adjusted for opponent strength."""
    data = Inputs(spark, data_dir)
    return seasons.team_strength_ratings(data.matches, data.shots, iterations)


def approx_distinct_players(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active players by season, by competition and overall from stored per-season sketches."""
    data = Inputs(spark, data_dir)
    with Store(
        spark, sketch_dir or new_scratch_dir(spark, "sketches")
    ).publish() as version:
        version.replace(
            {"player_sketches": seasons.player_sketches(data.events, data.matches)}
        )
    return seasons.active_players(version.read("player_sketches"))


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career totals and per-appearance rates for each player id."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(
        players.player_profile(data.lineups, data.shots, data.passes, data.events)
    )


def player_per_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive minutes played from the event files and compute shots and xG per 90 minutes."""
    return players.player_per_90(
        get_first_deliveries(Inputs(spark, data_dir).log(EVENT_FEED), EVENT_FEED)
    )


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goals and xG for and against each player's team while that player was on the pitch."""
    return decimals_to_doubles(
        plus_minus.player_plus_minus(
            get_first_deliveries(Inputs(spark, data_dir).log(EVENT_FEED), EVENT_FEED)
        )
    )


def player_main_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's most frequent team and name spelling."""
    return players.player_main_team(Inputs(spark, data_dir).events)


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history as consecutive spells with date ranges."""
    data = Inputs(spark, data_dir)
    return players.player_team_spells(data.lineups, data.matches)


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group player records that likely refer to the same person across ids, name spellings or teams."""
    return players.player_identity_groups(Inputs(spark, data_dir).events)


def xg_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of the provider's xG by body part and probability bin of width 0.1."""
    return shooting.xg_calibration(Inputs(spark, data_dir).shots)


def finishing_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how likely each player's goal count is to arise by chance, given their shots."""
    return decimals_to_doubles(shooting.finishing_luck(Inputs(spark, data_dir).shots))


def shot_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot assists, goal assists and expected assists per passer."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(
        sequences.shot_assists(data.shots, data.passes, data.events)
    )


def goalward_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each player's passes that moved the ball closer to goal and the yards gained."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(passing.goalward_passes(data.passes, data.events))


def completion_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each regular passer's completion rate among players in the same position."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(passing.completion_by_role(data.passes, data.lineups))


def approx_pass_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pass length quantiles, by team and overall."""
    return passing.pass_length_quantiles(Inputs(spark, data_dir).passes)


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pass attempts, completions and start locations by team, passer name and recipient name."""
    data = Inputs(spark, data_dir)
    return passing.pass_network(data.passes, data.events)


def pass_network_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each player name in its team's network of completed passes."""
    return pagerank.pass_network_rank(Inputs(spark, data_dir).passes, iterations)


def timed_pressing_success(
    spark: SparkSession, data_dir: str, within_millis: int = 5000
) -> DataFrame:
    """Compare each team's pressing success within a time window and within an event-count window."""
    return decimals_to_doubles(
        pressing.timed_pressing_success(Inputs(spark, data_dir).events, within_millis)
    )


def game_state_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's shooting, passing and pressing by game state: leading, level or trailing."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(
        game_states.game_state_splits(data.events, data.shots, data.passes)
    )


def event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each match for missing, duplicate and skipped indexes, and for events off the pitch or without a type."""
    return sequences.event_sequence_audit(Inputs(spark, data_dir).events)


def possession_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every possession in each match, with its passes and the xG of any shot that ends it."""
    data = Inputs(spark, data_dir)
    return decimals_to_doubles(sequences.possession_sequences(data.events, data.shots))


def frequent_event_patterns(
    spark: SparkSession, data_dir: str, length: int = 5
) -> DataFrame:
    """Find the most frequent sequences of consecutive event types (n-grams)."""
    return sequences.frequent_event_patterns(Inputs(spark, data_dir).events, length)


def pitch_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of events across pitch zones, per team and event type."""
    return zones.pitch_heatmap(Inputs(spark, data_dir).events)


def zone_threat(spark: SparkSession, data_dir: str, horizon: int = 10) -> DataFrame:
    """Compute the probability of scoring within ``horizon`` actions from each zone, per competition."""
    data = Inputs(spark, data_dir)
    return zones.zone_threat(
        data.matches, data.events, data.passes, data.shots, horizon
    )
