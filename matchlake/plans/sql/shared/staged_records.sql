-- The staged records of the six known files. `kinds` has one letter per column:
-- s text, l 64-bit integer, i 32-bit integer, n number, b flag, d date.
SELECT batch_id, line_no, table_name, kinds, match_cell, player_cell, event_cell,
       list_transform(
           regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
           lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')) AS cells,
       regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+')
           AND len(cells) = length(kinds) AS has_all_cells,
       has_all_cells AND list_bool_and(list_transform(cells, lambda cell, i: cell IS NULL OR CASE kinds[i]
           WHEN 'l' THEN regexp_full_match(cell, '[+-]?\d+(\.0)?')
               AND try_cast(split_part(cell, '.', 1) AS BIGINT) IS NOT NULL
           WHEN 'i' THEN regexp_full_match(cell, '[+-]?\d+(\.0)?')
               AND try_cast(split_part(cell, '.', 1) AS INT) IS NOT NULL
           WHEN 'n' THEN regexp_full_match(cell, '[-+.eE\d]+') AND try_cast(cell AS DECIMAL(20, 12)) IS NOT NULL
           WHEN 'd' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL
           WHEN 'b' THEN cell IN ('True', 'False')
           ELSE true END)) AS is_good
FROM staged_lines
JOIN (VALUES ('matches', 'ldssiiss', 1, NULL, NULL),
             ('players', 'lss', NULL, 1, NULL),
             ('events', 'sliisiisslsnns', 2, NULL, 1),
             ('shots', 'slslsinnnsss', 2, NULL, 1),
             ('passes', 'slslsinnssbb', 2, NULL, 1),
             ('lineups', 'lslsis', 1, 3, NULL)) AS known(table_name, kinds, match_cell, player_cell, event_cell)
  ON file_name = table_name || '.csv'
WHERE line_no > 1
