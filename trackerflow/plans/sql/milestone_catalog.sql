-- with: _stored, _responses, _issues, _versions
, matched AS (
  SELECT t.pos, t.title, first(v.description ORDER BY v.seq) AS description,
    first(v.release_date ORDER BY v.seq) AS release_date, first(v.released ORDER BY v.seq) AS released,
    count(v.seq) AS n
  FROM milestone_titles t LEFT JOIN in_use_seq v ON v.title = t.title GROUP BY t.pos, t.title
)
SELECT pos, title, CASE WHEN n > 0 THEN description END AS description,
  CASE WHEN n > 0 THEN release_date::TIMESTAMP END AS due_on,
  CASE WHEN n > 0 THEN CASE WHEN released THEN 'closed' ELSE 'open' END END AS state
FROM matched
