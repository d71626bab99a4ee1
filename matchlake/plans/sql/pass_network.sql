WITH links AS (
    SELECT p.team, p.player_name AS passer, pass_recipient AS recipient, count(*) AS attempts,
           count(*) - count(pass_outcome) AS completed,
           avg(location_x) FILTER (location_y IS NOT NULL) AS mean_x,
           avg(location_y) FILTER (location_x IS NOT NULL) AS mean_y
    FROM passes p LEFT JOIN match_events USING (event_id)
    WHERE p.team IS NOT NULL AND p.player_name IS NOT NULL AND pass_recipient IS NOT NULL
    GROUP BY ALL
)
SELECT a.team, a.passer, a.recipient, a.attempts, a.completed, coalesce(b.completed, 0) AS returned, a.mean_x, a.mean_y
FROM links a LEFT JOIN links b ON b.team = a.team AND b.passer = a.recipient AND b.recipient = a.passer
