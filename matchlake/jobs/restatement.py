"""Incrementally update stored KPI tables from new and corrected event files, at a cost proportional to those files.

Alongside the five views, the store keeps their exact underlying sums, per match and in total. When a match gets a new
file, its old sums are subtracted from the totals and its new sums are added. No rows of other matches are read.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from matchlake.functions.frames import all_not_null, union_all
from matchlake.functions.numeric import decimals_to_doubles
from matchlake.jobs.updates import get_latest_match_events
from matchlake.operators import flatten
from matchlake.operators.matches import match_xg_summary
from matchlake.operators.passing import passing_kpis, passing_sums
from matchlake.operators.pressing import (
    pressing_kpis,
    pressing_sums,
    team_match_pressing,
)
from matchlake.operators.reports import top_chance_creators
from matchlake.operators.shooting import shooting_kpis, shooting_sums
from matchlake.runtime import run_in_parallel, written
from matchlake.schemas import PLAYER_COLUMNS
from matchlake.sources.feeds import EVENT_FEED, filter_deliveries_by_ids
from matchlake.sources.live_tables import LiveTable, sum_by
from matchlake.sources.store import Draft, Store, Version

# The delivery applied to each match, and a change log of metrics with the version that changed them.
APPLIED_DELIVERIES = LiveTable("applied_deliveries")
RESTATEMENTS = LiveTable("restatements")

# Each view's key and the metric tracked for changes. Stored xG has two decimal places and is summed as a decimal.
HEADLINE_METRICS = {
    "player_shooting_stats": (PLAYER_COLUMNS, "total_xg"),
    "player_passing_stats": (PLAYER_COLUMNS, "completed_passes"),
    "top_chance_creators": (PLAYER_COLUMNS, "key_passes"),
    "team_pressing_stats": (["team"], "total_pressures"),
    "match_xg_summary": (
        ["match_id"],
        "CAST(home_xg AS decimal(28,2)) + CAST(away_xg AS decimal(28,2))",
    ),
}

_MATCH_KEY = ["match_id"]
_SUM_KEYS = {
    "shooting": PLAYER_COLUMNS,
    "passing": PLAYER_COLUMNS,
    "pressing": ["team"],
}
_SUMMARY_VIEW = "match_xg_summary"


def _aggregate_by_match(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute per-match sums for each kind in ``_SUM_KEYS``, materialized because several steps read them."""
    sums = [
        shooting_sums(tables["shots"], by=_MATCH_KEY),
        passing_sums(tables["passes"], by=_MATCH_KEY),
        pressing_sums(team_match_pressing(tables["events"]), by=_MATCH_KEY),
    ]
    return dict(zip(_SUM_KEYS, run_in_parallel(sums[0].sparkSession, written, sums)))


def _sort_by_match(sums: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Sort the sums by match so that replacing a match rewrites few files."""
    return {
        f"{kind}_by_match": df.orderBy(*_MATCH_KEY, *_SUM_KEYS[kind])
        for kind, df in sums.items()
    }


def _store_totals(draft: Draft, partial_sums: Mapping[str, DataFrame]) -> None:
    """Aggregate the partial sums into totals, and store those with the four player and team views derived from them."""
    draft.replace(
        {
            kind: sum_by(keys)(partial_sums[kind].drop(*_MATCH_KEY))
            for kind, keys in _SUM_KEYS.items()
        }
    )
    passing = passing_kpis(draft.read("passing"))
    views = {
        "player_shooting_stats": shooting_kpis(draft.read("shooting")),
        "player_passing_stats": passing,
        "top_chance_creators": top_chance_creators(passing),
        "team_pressing_stats": pressing_kpis(draft.read("pressing")),
    }
    draft.replace({name: decimals_to_doubles(view) for name, view in views.items()})


def _initialize_kpis(tables: Mapping[str, DataFrame], store: Store) -> None:
    sums = _aggregate_by_match(tables)
    with store.publish() as draft:
        draft.replace(
            {
                **_sort_by_match(sums),
                _SUMMARY_VIEW: decimals_to_doubles(
                    match_xg_summary(tables["matches"], sums["shooting"])
                ),
            }
        )
        _store_totals(draft, sums)


def _get_unapplied_deliveries(event_log: DataFrame, version: Version) -> DataFrame:
    """Return the deliveries newer than the one applied to their match, so that no other payload is parsed."""
    if APPLIED_DELIVERIES.name not in version:
        return event_log
    applied = version.read(APPLIED_DELIVERIES.name).toDF("applied_to", "applied_id")
    candidates = event_log.filter(EVENT_FEED.is_well_named()).withColumns(
        EVENT_FEED.ids()
    )
    is_outdated = (col("applied_to") == col("match_id")) & (
        col("applied_id") >= col("delivery_id")
    )
    return filter_deliveries_by_ids(
        event_log, candidates.join(applied, is_outdated, "left_anti")
    )[0]


def _get_changed_match_ids(matches: DataFrame, version: Version) -> DataFrame:
    """Return the ids of matches that were added, removed or modified relative to the stored summary."""
    fixture_cols = [*_MATCH_KEY, "match_date", "home_team", "away_team"]
    current_matches = matches.select(*fixture_cols, "home_score", "away_score")
    combined = current_matches.union(
        version.read(_SUMMARY_VIEW).select(*fixture_cols, "home_goals", "away_goals")
    )
    return (
        combined.groupBy(combined.columns)
        .count()
        .filter(col("count") == 1)
        .select(_MATCH_KEY)
    )


def _replace_match_sums(
    draft: Draft, new_sums: Mapping[str, DataFrame], match_ids: DataFrame
) -> None:
    def union_totals_with_deltas(kind: str) -> DataFrame:
        keys, totals = _SUM_KEYS[kind], draft.read(kind)
        old_sums = draft.read(f"{kind}_by_match").join(
            match_ids, _MATCH_KEY, "left_semi"
        )
        retractions = old_sums.select(
            *keys,
            *((-col(metric)).alias(metric) for metric in totals.drop(*keys).columns),
        )
        return union_all([totals, retractions, new_sums[kind]])

    _store_totals(draft, {kind: union_totals_with_deltas(kind) for kind in _SUM_KEYS})
    draft.replace_by_id(_sort_by_match(new_sums), match_ids)


def diff_kpis(before: Version, after: Version) -> DataFrame:
    """Return the stored view rows that were ``added`` or ``removed``, or whose headline metric ``changed``."""
    key_cols = ["view_name", *_MATCH_KEY, *PLAYER_COLUMNS]
    combined = union_all(
        version.read(view).selectExpr(
            f"'{view}' AS view_name", *key, f"array(double({metric})) AS {label}"
        )
        for view, (key, metric) in HEADLINE_METRICS.items()
        for label, version in [("old", before), ("new", after)]
    )
    pairs = combined.groupBy(key_cols).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change_type = (
        when(~all_not_null("old"), "added")
        .when(~all_not_null("new"), "removed")
        .otherwise("changed")
        .alias("change")
    )
    value_cols = (col(label)[0].alias(f"{label}_value") for label in ("old", "new"))
    return pairs.filter(~col("old").eqNullSafe(col("new"))).select(
        *key_cols, change_type, *value_cols
    )


def restate_kpis(
    tables: Mapping[str, DataFrame], event_log: DataFrame, kpi_dir: str
) -> DataFrame:
    """Apply each match's latest valid event file to the stored views, and return the changes from ``diff_kpis``.

    The first call computes the views from ``tables``; later calls read only its matches table. All stored tables are
    updated atomically. Nothing is updated if there are no new files and no changed matches.
    """
    store = Store(event_log.sparkSession, kpi_dir)
    if _SUMMARY_VIEW not in store.current():
        _initialize_kpis(tables, store)
    before = store.current()
    events, files = get_latest_match_events(
        _get_unapplied_deliveries(event_log, before)
    )
    files = written(files.select(*_MATCH_KEY, "delivery_id"))
    affected_ids = written(
        files.select(_MATCH_KEY)
        .union(_get_changed_match_ids(tables["matches"], before))
        .distinct()
    )
    if affected_ids.isEmpty():
        return diff_kpis(before, before).limit(0)
    with store.publish() as draft:
        _replace_match_sums(
            draft,
            _aggregate_by_match(flatten.split_event_tables(written(events))),
            files.select(_MATCH_KEY),
        )
        inputs = [tables["matches"], draft.read("shooting_by_match")]
        summary = match_xg_summary(
            *(df.join(affected_ids, _MATCH_KEY, "left_semi") for df in inputs)
        )
        draft.replace_by_id({_SUMMARY_VIEW: decimals_to_doubles(summary)}, affected_ids)
        APPLIED_DELIVERIES.add(draft, files)
        changes = diff_kpis(before, draft).withColumn("version", lit(draft.number))
        return RESTATEMENTS.add(draft, changes).drop("version")
