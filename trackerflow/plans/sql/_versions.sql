-- Fix and affected version occurrences of the live issues, the first copy of each version, and versions in use.
version_occ AS (
  SELECT issue_no, 'fix' AS kind, 0 AS k, (i - 1)::INTEGER AS pos, v
  FROM (SELECT issue_no, unnest(json_extract(f, '$.fixVersions[*]')) AS v,
               generate_subscripts(json_extract(f, '$.fixVersions[*]'), 1) AS i FROM issues)
  UNION ALL
  SELECT issue_no, 'affected', 1, (i - 1)::INTEGER, v
  FROM (SELECT issue_no, unnest(json_extract(f, '$.versions[*]')) AS v,
               generate_subscripts(json_extract(f, '$.versions[*]'), 1) AS i FROM issues)
),
version_texts AS (
  SELECT issue_no, kind, k, pos, json_extract_string(v, '$.self') AS self, json_extract_string(v, '$.name') AS name,
    json_extract_string(v, '$.description') AS description,
    json_extract_string(v, '$.releaseDate') AS release_text, json_extract_string(v, '$.userReleaseDate') AS user_text,
    json_extract(v, '$.archived')::BOOLEAN AS archived, json_extract(v, '$.released')::BOOLEAN AS released
  FROM version_occ
),
version_rows_ AS (
  SELECT *,
    regexp_replace(CASE WHEN starts_with(name, 'Koru ') THEN substr(name, 6) ELSE name END,
                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
    try_strptime(release_text, '%Y-%m-%d')::DATE AS rel_date,
    CASE WHEN regexp_full_match(user_text, '[0-9]{1,2}/[A-Za-z]{3}/[0-9]{2}')
         THEN try_strptime(regexp_replace(user_text, '/([0-9]{2})$', '/20\1'), '%d/%b/%Y')::DATE
         ELSE try_strptime(user_text, '%d/%b/%Y')::DATE END AS user_date
  FROM version_texts
),
versions_ AS (
  SELECT *, coalesce(rel_date, user_date) AS release_date FROM version_rows_
),
version_dim_ AS (
  SELECT self, first(name ORDER BY issue_no, k, pos) AS name, first(title ORDER BY issue_no, k, pos) AS title,
    first(description ORDER BY issue_no, k, pos) AS description,
    first(release_date ORDER BY issue_no, k, pos) AS release_date,
    first(archived ORDER BY issue_no, k, pos) AS archived, first(released ORDER BY issue_no, k, pos) AS released,
    first(release_text ORDER BY issue_no, k, pos) AS release_text, first(user_text ORDER BY issue_no, k, pos) AS user_text,
    first(rel_date ORDER BY issue_no, k, pos) AS rel_date, first(user_date ORDER BY issue_no, k, pos) AS user_date,
    count(DISTINCT issue_no) AS n_issues
  FROM versions_ GROUP BY self
),
in_use AS (
  SELECT name, description, release_date, archived, released, first(title) AS title,
    first(self ORDER BY issue_no, k, pos) AS first_self, min((issue_no, k, pos)) AS o
  FROM versions_ GROUP BY name, description, release_date, archived, released
),
in_use_seq AS (
  SELECT (row_number() OVER (ORDER BY o))::INTEGER AS seq, * FROM in_use
),
first_titles AS (
  SELECT i.issue_no, v.title AS first_title
  FROM issues i LEFT JOIN versions_ v ON v.issue_no = i.issue_no AND v.kind = 'fix' AND v.pos = 0
)
