"""Per-tournament KPI views, headline metrics and leaderboards, computed in one job and partitioned by tournament."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, lit

from matchlake.functions.frames import union_all
from matchlake.functions.numeric import decimals_to_doubles
from matchlake.operators.matches import match_xg_summary
from matchlake.operators.ordering import with_group_row_number, top_n_per_group
from matchlake.operators.passing import (
    chance_creators,
    player_passing_stats,
    qualified_passers,
)
from matchlake.operators.pressing import pooled_pressing, team_match_pressing
from matchlake.operators.reports import tournament_overview
from matchlake.operators.seasons import SEASON_KEY, filter_by_tournament
from matchlake.operators.shooting import player_shooting_stats
from matchlake.operators.skew import skewed_join
from matchlake.runtime import run_in_parallel, written
from matchlake.schemas import PLAYER_COLUMNS
from matchlake.sources.store import Store, Version
from matchlake.sources.tournament_folders import (
    get_partition_folders,
    is_partitioned_by_tournament,
    tournament_key,
    write_by_tournament,
)

# Maps each stored report to the columns that uniquely identify a row within a tournament.
REPORTS = {
    "player_shooting_stats": PLAYER_COLUMNS,
    "player_passing_stats": PLAYER_COLUMNS,
    "team_pressing_stats": ["team"],
    "match_xg_summary": ["match_id"],
    "top_chance_creators": ["place"],
    "tournament_overview": [],
}

_PLAYER_MATCH_KEY = ["match_id", *PLAYER_COLUMNS]


def _with_tournament(df: DataFrame, matches: DataFrame, salt_col: str) -> DataFrame:
    return skewed_join(
        df, matches.select("match_id", *SEASON_KEY), ["match_id"], salt_col
    )


def tournament_pressing_stats(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the pressing KPIs for each team in each tournament."""
    return pooled_pressing(
        _with_tournament(team_match_pressing(events), matches, "team"), SEASON_KEY
    )


def _build_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the reports, materializing the aggregates first because a sorted, partitioned write reads its input twice."""
    matches = tables["matches"]
    aggregates = [
        player_shooting_stats(
            _with_tournament(tables["shots"], matches, "event_id"), by=SEASON_KEY
        ),
        player_passing_stats(
            _with_tournament(tables["passes"], matches, "event_id"), by=SEASON_KEY
        ),
        tournament_pressing_stats(matches, tables["events"]),
        match_xg_summary(matches, tables["shots"], keep=SEASON_KEY),
    ]
    shooting, passing, pressing, summary = run_in_parallel(
        matches.sparkSession, written, aggregates
    )
    creator_order = [desc("key_passes"), *map(asc_nulls_last, PLAYER_COLUMNS)]
    return {
        "player_shooting_stats": shooting,
        "player_passing_stats": passing,
        "team_pressing_stats": pressing,
        "match_xg_summary": summary,
        "top_chance_creators": with_group_row_number(
            chance_creators(passing, keep=SEASON_KEY), SEASON_KEY, creator_order
        ),
        "tournament_overview": tournament_overview(summary, by=SEASON_KEY),
    }


def publish_reports(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    competition: str | None = None,
    season: str | None = None,
) -> Version:
    """Publish the ``REPORTS`` partitioned by tournament, each with ``competition`` and ``season`` columns.

    If a competition or season is given, only its partitions are overwritten, and ``tables`` only needs its rows.
    """
    selected_matches = filter_by_tournament(tables["matches"], competition, season)
    is_partial = (competition, season) != (None, None)
    store = Store(selected_matches.sparkSession, output_dir)
    with store.publish() as draft:
        if is_partial and not is_partitioned_by_tournament(draft, *draft.tables):
            raise ValueError(
                f"{output_dir} is not partitioned by tournament. Write all tournaments first."
            )
        reports = _build_reports({**tables, "matches": selected_matches})

        def write_report(name: str) -> None:
            replaced_folders = (
                get_partition_folders(draft, name, competition, season)
                if is_partial
                else draft.folders(name)
            )
            df = decimals_to_doubles(reports[name]).select("*", tournament_key())
            write_by_tournament(draft, name, df, REPORTS[name], replaced_folders)

        run_in_parallel(store.spark, write_report, REPORTS)
    return store.current()


def leaderboards(
    published: Version,
    competition: str | None = None,
    season: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return five leaderboards per selected tournament. All but creators and pressing are limited to ``top_n`` rows."""

    def read_report(name: str) -> DataFrame:
        return published.read(
            name, get_partition_folders(published, name, competition, season)
        )

    def select_scores(
        board: str, df: DataFrame, score: Column, entity_cols: list[str]
    ) -> DataFrame:
        return df.select(
            *SEASON_KEY,
            lit(board).alias("board"),
            *entity_cols,
            score.cast("double").alias("score"),
        )

    board_key = [*SEASON_KEY, "board"]
    top_n_candidates = [
        select_scores(
            "shooters",
            read_report("player_shooting_stats"),
            col("total_xg"),
            PLAYER_COLUMNS,
        ),
        select_scores(
            "passers",
            qualified_passers(read_report("player_passing_stats")),
            col("completion_rate_pct"),
            PLAYER_COLUMNS,
        ),
        select_scores(
            "gaps",
            read_report("match_xg_summary"),
            F.abs("total_xg_diff"),
            ["match_id"],
        ),
    ]
    team_scores = select_scores(
        "pressing",
        read_report("team_pressing_stats"),
        col("avg_pressures_per_match"),
        ["team"],
    )
    boards = [
        top_n_per_group(
            union_all(top_n_candidates),
            board_key,
            [desc_nulls_first("score"), *map(asc_nulls_last, _PLAYER_MATCH_KEY)],
            top_n,
        ),
        with_group_row_number(
            team_scores, board_key, [desc("score"), asc_nulls_last("team")]
        ),
        select_scores(
            "creators",
            read_report("top_chance_creators"),
            col("key_passes"),
            [*PLAYER_COLUMNS, "place"],
        ),
    ]
    return union_all(boards).select(*board_key, "place", *_PLAYER_MATCH_KEY, "score")
