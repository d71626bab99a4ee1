WITH updates AS (
    SELECT match_id, match_date, home_team, away_team, home_score, away_score, competition, season
    FROM {{listings}}
    WHERE from_last = 1 AND match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivery_id DESC, position DESC) = 1
), changed AS (
    FROM updates EXCEPT FROM match_results
)
SELECT *, if(match_id IN (SELECT match_id FROM match_results), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'unchanged' FROM match_results ANTI JOIN changed USING (match_id)
