"""Monte Carlo season simulation, with match outcomes sampled from shot-based probabilities.

Random draws are seeded per match, so both teams get the same outcome in each replay without being co-located in a
task. Points are summed per team. Each tournament's replays are then split into chunks ("runs") small enough for a
task to hold the team-by-replay matrix in memory.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, least, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.functions.football import WIN_POINTS
from matchlake.functions.frames import repartition_for_compute
from matchlake.operators.matches import expected_points, one_row_per_side
from matchlake.operators.seasons import SEASON_KEY, completed_matches
from matchlake.operators.skew import with_group_summary
from matchlake.runtime import checkpoint_to_shared_dir, register_module_by_value

register_module_by_value(__name__)

CELLS_PER_RUN = 1_000_000

_TEAM_KEY = [*SEASON_KEY, "team"]
_COUNT_COLUMNS = ("p_first", "p_higher", "p_lower")
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(_TEAM_KEY, pa.string())
    | dict.fromkeys(["run", "played", "points"], pa.int64())
    | {"replayed": pa.binary()}
)


def _simulate_points(side: dict, replays: int) -> np.ndarray:
    samples = np.random.default_rng(side["match_id"] % 2**64).random(replays)
    home_wins = samples < side["p_home"]
    away_wins = samples >= side["p_home"] + side["p_draw"]
    return WIN_POINTS * (home_wins if side["side"] == "home" else away_wins) + ~(
        home_wins | away_wins
    )


def _sum_team_points(
    batches: Iterator[pa.RecordBatch], replays: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of actual and simulated points over each team's consecutive rows, with one row per run."""
    for batch in batches:
        for (*team_key, num_runs), group in groupby(
            batch.to_pylist(), itemgetter(*_TEAM_KEY, "runs")
        ):
            sides = list(group)
            actual = dict(
                zip(_TEAM_KEY, team_key),
                played=len(sides),
                points=sum(side["points"] for side in sides),
            )
            simulated = sum(_simulate_points(side, replays) for side in sides).astype(
                np.int32
            )
            run_bounds = pairwise(
                replays * run // num_runs for run in range(num_runs + 1)
            )
            rows = [
                actual | {"run": start, "replayed": simulated[start:stop].tobytes()}
                for start, stop in run_bounds
            ]
            yield pa.RecordBatch.from_pylist(rows, _RUN_SCHEMA)


def _standings(points: np.ndarray) -> np.ndarray:
    """Rank teams (rows) within each season (column) as one plus the number of teams with more points."""
    num_teams, num_seasons = points.shape
    offset_points = points + np.arange(num_seasons) * (points.max() + 1)
    return (
        1
        + num_teams * np.arange(1, num_seasons + 1)
        - np.sort(offset_points, axis=None).searchsorted(offset_points, "right")
    )


def _rank_run(parts: pa.Table) -> pa.Table:
    _, first_indexes, team_indexes = np.unique(
        parts["team"].to_numpy(), return_index=True, return_inverse=True
    )
    simulated = np.stack(
        [np.frombuffer(buffer, np.int32) for buffer in parts["replayed"].to_pylist()]
    )
    totals = np.zeros((len(first_indexes), 2 + simulated.shape[1]), np.int64)
    np.add.at(
        totals,
        team_indexes,
        np.column_stack([parts["played"], parts["points"], simulated]),
    )
    actual_ranks, sim_ranks = np.hsplit(_standings(totals[:, 1:]), [1])
    counts = dict(
        zip(
            _COUNT_COLUMNS,
            np.sum(
                [sim_ranks == 1, sim_ranks < actual_ranks, sim_ranks > actual_ranks],
                axis=2,
            ),
        )
    )
    keys = {name: parts[name].take(first_indexes) for name in _TEAM_KEY}
    return pa.table(
        keys
        | {
            "played": totals[:, 0],
            "points": totals[:, 1],
            "standing": actual_ranks[:, 0],
        }
        | counts
    )


def season_simulation(
    matches: DataFrame, shots: DataFrame, replays: int = 10_000
) -> DataFrame:
    """Return each team's actual standing per tournament and its probabilities of finishing first, higher or lower.

    Teams with equal points share a standing. The standard error of each simulated probability is at most
    ``0.5 / sqrt(replays)``.
    """
    completed = completed_matches(matches)
    # Round the probabilities so that floating-point summation order cannot change a sampled outcome.
    rounded_cols = (F.round(name, 9).alias(name) for name in ("p_home", "p_draw"))
    probabilities = expected_points(completed, shots).select("match_id", *rounded_cols)
    sides = one_row_per_side(completed.join(probabilities, "match_id"), "score")
    scored = col("score_for")
    conceded = col("score_against")
    points = (
        when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, 1)
        .otherwise(0)
        .alias("points")
    )
    sides = checkpoint_to_shared_dir(
        sides.select(*_TEAM_KEY, "match_id", "side", "p_home", "p_draw", points)
    )

    num_runs = least(
        ceil(count_distinct("team") * replays / CELLS_PER_RUN), lit(replays)
    ).alias("runs")
    sides_with_counts = with_group_summary(
        sides,
        sides.groupBy(*SEASON_KEY).agg(count("*").alias("sides"), num_runs),
        SEASON_KEY,
        "sides",
    )
    num_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_team = sides_with_counts.repartitionByRange(
        num_partitions, *_TEAM_KEY, "match_id"
    ).sortWithinPartitions(*_TEAM_KEY)
    partial_sums = by_team.mapInArrow(
        lambda batches: _sum_team_points(batches, replays),
        from_arrow_schema(_RUN_SCHEMA),
    )

    actual_cols = ["played", "points", "standing"]
    schema = ", ".join(
        [
            *(f"{name} string" for name in _TEAM_KEY),
            *(f"{name} bigint" for name in (*actual_cols, *_COUNT_COLUMNS)),
        ]
    )
    ranked = (
        repartition_for_compute(partial_sums, *SEASON_KEY, "run")
        .groupBy(*SEASON_KEY, "run")
        .applyInArrow(_rank_run, schema)
    )
    return ranked.groupBy(*_TEAM_KEY, *actual_cols).agg(
        *((F.sum(name) / replays).alias(name) for name in _COUNT_COLUMNS)
    )
