WITH gains AS (
    SELECT p.*, round((sqrt(pow(120 - location_x, 2) + pow(40 - location_y, 2))
                     - sqrt(pow(120 - location_x - pass_length * cos(pass_angle), 2)
                          + pow(40 - location_y - pass_length * sin(pass_angle), 2)))::DECIMAL(24, 10), 2) AS gain
    FROM passes p JOIN match_events USING (event_id)
)
SELECT player_id, player_name, team, count(*) AS located_passes, count(*) FILTER (pass_length > 25) AS long_passes,
       count(*) FILTER (gain > 0) AS goalward_passes, count(*) FILTER (gain > 25) AS progressive_passes,
       coalesce(sum(gain) FILTER (pass_outcome IS NULL), 0)::DOUBLE AS yards_gained
FROM gains
WHERE gain IS NOT NULL
GROUP BY ALL
