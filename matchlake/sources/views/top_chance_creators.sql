WITH creators AS (
    SELECT player_id, player_name, team, shiftright(player_id, 16) AS block,
           count_if(pass_through_ball) AS key_passes, count(*) AS total_passes
    FROM {database}.passes
    GROUP BY ALL
    HAVING key_passes > 0
), paths AS (
    -- The order is a tree: key passes first, then 16 bits of the id at each depth. Places are counted among
    -- siblings, so no task sorts all the players, however sparse or clustered their ids are.
    SELECT *, explode(array(
        struct(0 AS depth, 0L AS passes, 0L AS parent, -key_passes AS child),
        struct(1 AS depth, key_passes AS passes, 0L AS parent, shiftright(block, 32) AS child),
        struct(2 AS depth, key_passes AS passes, shiftright(block, 32) AS parent, shiftright(block, 16) AS child),
        struct(3 AS depth, key_passes AS passes, shiftright(block, 16) AS parent, block AS child)
    )) AS node
    FROM (SELECT key_passes, block, count(*) AS players FROM creators GROUP BY ALL)
), nodes AS (
    SELECT node, sum(players) OVER (
               PARTITION BY node.depth, node.passes, node.parent ORDER BY node.child NULLS LAST
           ) - players AS ahead
    FROM (SELECT node, sum(players) AS players FROM paths GROUP BY node)
), blocks AS (
    SELECT key_passes AS block_passes, block AS block_number, sum(ahead) AS ahead
    FROM paths JOIN nodes USING (node)
    GROUP BY ALL
)
SELECT player_id, player_name, team, key_passes, total_passes,
       double(round(CAST(100 * key_passes AS decimal(19, 0)) / total_passes, 2)) AS key_pass_rate_pct,
       ahead + row_number() OVER (
           PARTITION BY key_passes, block ORDER BY player_id, player_name NULLS LAST, team NULLS LAST
       ) AS place
FROM creators JOIN blocks ON key_passes = block_passes AND block <=> block_number
