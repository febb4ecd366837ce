-- Every element of every recorded milestone page, with its members.
items AS (
  SELECT page, generate_subscripts(json_extract(payload, '$[*]'), 1) - 1 AS pos,
         unnest(json_extract(payload, '$[*]')) AS m
  FROM milestone_pages WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
scan AS (
  SELECT page, pos::INTEGER AS pos,
    CASE WHEN json_type(m, '$.number') IN ('BIGINT', 'UBIGINT') THEN json_extract(m, '$.number')::INTEGER END AS number,
    CASE WHEN json_type(m, '$.title') = 'VARCHAR' THEN json_extract_string(m, '$.title') END AS title,
    CASE WHEN json_type(m, '$.state') = 'VARCHAR' THEN json_extract_string(m, '$.state') END AS state,
    CASE WHEN json_type(m, '$.description') = 'VARCHAR' THEN json_extract_string(m, '$.description') END AS description,
    try_cast(json_extract_string(m, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(json_extract_string(m, '$.updated_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    try_cast(json_extract_string(m, '$.closed_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at,
    try_cast(json_extract_string(m, '$.due_on') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS due_on
  FROM items
),
first_numbers AS (
  SELECT title, first(number ORDER BY page, pos) AS milestone, count(*) AS n_numbers
  FROM scan WHERE title IS NOT NULL GROUP BY title
)
