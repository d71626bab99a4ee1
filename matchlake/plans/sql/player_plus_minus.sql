WITH e AS (
    FROM (SELECT *, (item ->> '$.index')::INT AS moment FROM {{delivered_events}}
          WHERE from_first = 1 AND event_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY file_path, event_id ORDER BY position) = 1)
    WHERE match_period BETWEEN 1 AND 4 AND moment IS NOT NULL AND team IS NOT NULL
), entries AS (
    SELECT file_path, team, player_id, min(moment) AS entered
    FROM (SELECT file_path, team, moment, unnest(item ->> '$.tactics.lineup[*].player.id')::BIGINT AS player_id
          FROM e WHERE event_type = 'Starting XI'
          UNION ALL
          SELECT file_path, team, moment, (item ->> '$.substitution.replacement.id')::BIGINT
          FROM e WHERE event_type = 'Substitution')
    WHERE player_id IS NOT NULL
    GROUP BY ALL
), exits AS (
    SELECT file_path, team, player_id, min(moment) AS taken_off FROM e WHERE event_type = 'Substitution' GROUP BY ALL
), attempts AS (
    SELECT file_path AS shot_file, team AS shot_team, moment, xg, (item ->> '$.shot.outcome.name') = 'Goal' AS scored
    FROM e WHERE is_shot
)
SELECT player_id, team, count(DISTINCT file_path) AS appearances,
       count(*) FILTER (scored AND shot_team = team) AS goals_for,
       count(*) FILTER (scored AND shot_team <> team) AS goals_against,
       goals_for - goals_against AS plus_minus,
       coalesce(sum(xg) FILTER (shot_team = team), 0) AS xg_for,
       coalesce(sum(xg) FILTER (shot_team <> team), 0) AS xg_against
FROM entries
LEFT JOIN exits USING (file_path, team, player_id)
LEFT JOIN attempts ON shot_file = file_path AND moment > entered AND (taken_off IS NULL OR moment < taken_off)
GROUP BY player_id, team
