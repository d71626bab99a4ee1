-- The mean goes up by a cent beyond a half, and at a half only if that makes it even.
SELECT n AS total_matches, goals AS total_goals,
       CASE WHEN n > 0
            THEN sign(cents) * (abs(cents) // n + (2 * (abs(cents) % n) + abs(cents) // n % 2 > n)::INT) / 100
       END AS avg_xg
FROM (SELECT count(*) // 2 AS n, coalesce(sum(goals), 0)::BIGINT AS goals, (100 * sum(xg))::BIGINT AS cents
      FROM {{sides}})
