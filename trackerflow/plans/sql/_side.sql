-- Recorded secondary responses: the first decodable voter, watcher and group list of each URL.
side AS (
  SELECT url, payload, CASE WHEN json_valid(payload) THEN payload END AS j FROM side_responses
),
side_lists AS (
  SELECT url, payload,
    CASE WHEN json_type(j, '$.voters') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
           json_extract(j, '$.voters[*]'), lambda u: coalesce(json_type(u, '$.self') = 'VARCHAR'
             AND json_type(u, '$.name') = 'VARCHAR' AND json_type(u, '$.displayName') = 'VARCHAR', false))), true)
         THEN json_extract(j, '$.voters[*]') END AS voters,
    CASE WHEN json_type(j, '$.watchers') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
           json_extract(j, '$.watchers[*]'), lambda u: coalesce(json_type(u, '$.self') = 'VARCHAR'
             AND json_type(u, '$.name') = 'VARCHAR' AND json_type(u, '$.displayName') = 'VARCHAR', false))), true)
         THEN json_extract(j, '$.watchers[*]') END AS watchers,
    CASE WHEN json_type(j, '$.groups.items') = 'ARRAY' THEN json_extract(j, '$.groups.items[*]') END AS groups
  FROM side
),
first_lists AS (
  SELECT url,
    first(voters ORDER BY payload) FILTER (WHERE voters IS NOT NULL) AS voters,
    first(watchers ORDER BY payload) FILTER (WHERE watchers IS NOT NULL) AS watchers,
    first(groups ORDER BY payload) FILTER (WHERE groups IS NOT NULL) AS groups
  FROM side_lists GROUP BY url
)
