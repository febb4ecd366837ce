-- with: _stored, _responses, _issues
, mentions AS (
  SELECT issue_no, kind, pos,
    unnest(regexp_extract_all(body, '\[~[ \t]*([^ \t\n\x0B\f\r\]]+)[ \t]*\]', 1)) AS name
  FROM corpus
), per_name AS (
  SELECT name, count(*) AS n_mentions, count(DISTINCT (issue_no, kind, pos)) AS n_bodies
  FROM mentions GROUP BY name
)
SELECT p.name, p.n_mentions, p.n_bodies, u.login IS NOT NULL AS mapped, u.login
FROM per_name p LEFT JOIN user_map u ON u.name = p.name
