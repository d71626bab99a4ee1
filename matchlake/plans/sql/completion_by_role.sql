WITH roles AS (
    SELECT player_id, first_position AS main_position FROM lineups WHERE first_position IS NOT NULL
    GROUP BY player_id, first_position
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, first_position) = 1
), rates AS (
    SELECT player_id, count(*) AS total_passes,
           ((2000 * (count(*) - count(pass_outcome)) + count(*)) // (2 * count(*))) / 10 AS completion_rate_pct
    FROM passes GROUP BY player_id HAVING count(*) >= 50
)
SELECT *, count(*) OVER same_role AS peers, median(completion_rate_pct) OVER same_role AS role_median_pct,
       100 * (rank() OVER (same_role ORDER BY completion_rate_pct) - 1) / count(*) OVER same_role AS role_percentile
FROM roles JOIN rates USING (player_id)
WINDOW same_role AS (PARTITION BY main_position)
