SELECT event_type, field_name, count(*) AS event_count,
       count(*) FILTER (json_type(value) = 'NULL') AS null_count,
       count(nullif(value ->> '$.outcome.name', '')) AS outcome_count,
       coalesce(field_name = replace(lower(event_type), ' ', '_'), false) AS is_outcome_key
FROM (SELECT event_type, unnest(json_keys(item)) AS field_name, unnest(json_extract(item, '$.*')) AS value
      FROM {{delivered_events}}
      WHERE from_first = 1)
GROUP BY event_type, field_name
