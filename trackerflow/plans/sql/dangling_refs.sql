-- with: _stored, _responses, _issues
, refs AS (
  SELECT issue_no, 'body' AS origin,
    unnest(regexp_extract_all(body, '(?:^|[^\p{L}\p{Nd}])KX-([0-9]+)', 1)) AS digits
  FROM corpus
  UNION ALL
  SELECT issue_no, 'link', substr(target_key, 4) FROM edges WHERE regexp_full_match(target_key, 'KX-[0-9]+')
), counted AS (
  SELECT try_cast(digits AS BIGINT) AS target_no, origin, count(*) AS n_refs, count(DISTINCT issue_no) AS n_issues
  FROM refs WHERE try_cast(digits AS BIGINT) IS NOT NULL GROUP BY 1, 2
)
SELECT c.target_no, c.origin, coalesce(n.status, 'out_of_range') AS target_status, c.n_refs, c.n_issues
FROM counted c LEFT JOIN numbers n ON n.issue_no = c.target_no
WHERE coalesce(n.status, '') <> 'live'
