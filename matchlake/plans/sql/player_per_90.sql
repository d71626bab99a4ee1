WITH e AS (
    SELECT *, (item ->> '$.substitution.replacement.id')::BIGINT AS replacement
    FROM {{delivered_events}}
    WHERE from_first = 1 AND match_period BETWEEN 1 AND 4 AND match_minute IS NOT NULL
), entries AS (
    SELECT file_path, unnest(item ->> '$.tactics.lineup[*].player.id')::BIGINT AS player_id, 0 AS entered,
           0 AS preference
    FROM e WHERE event_type = 'Starting XI'
    UNION ALL
    SELECT file_path, replacement, match_minute, 1 FROM e WHERE event_type = 'Substitution'
), own AS (
    SELECT file_path, player_id, min(match_minute) FILTER (event_type = 'Substitution') AS taken_off,
           count(*) FILTER (is_shot) AS attempts, sum(xg) FILTER (is_shot) AS chance
    FROM e GROUP BY ALL
)
SELECT player_id, count(*) AS appearances,
       sum(greatest(coalesce(taken_off, whistle)::BIGINT - entered, 0))::BIGINT AS minutes_played,
       coalesce(sum(attempts), 0)::BIGINT AS shot_count, coalesce(sum(chance), 0) AS xg,
       90 * shot_count / nullif(minutes_played, 0) AS shots_per_90, 90 * xg / nullif(minutes_played, 0) AS xg_per_90
FROM (FROM entries QUALIFY row_number() OVER (PARTITION BY file_path, player_id ORDER BY preference, entered) = 1)
JOIN (SELECT file_path, max(match_minute) AS whistle FROM e GROUP BY ALL) USING (file_path)
LEFT JOIN own USING (file_path, player_id)
WHERE player_id IS NOT NULL
GROUP BY player_id
