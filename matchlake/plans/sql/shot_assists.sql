WITH pairs AS (
    SELECT p.player_id, p.player_name, p.team, s.shot_outcome, s.xg,
           p.pass_outcome IS NULL AND p.team = s.team AND p.pass_recipient = s.player_name AS sets_up
    FROM shots s
    JOIN match_events se ON se.event_id = s.event_id
    JOIN match_events pe ON pe.match_id = se.match_id AND pe.match_period = se.match_period
        AND pe.event_index < se.event_index
    JOIN passes p ON p.event_id = pe.event_id
    QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY pe.event_index DESC, pe.event_id DESC) = 1
)
SELECT player_id, player_name, team, count(*) AS shots_set_up, count(*) FILTER (shot_outcome = 'Goal') AS assists,
       coalesce(sum(xg), 0)::DOUBLE AS expected_assists
FROM pairs
WHERE sets_up
GROUP BY ALL
