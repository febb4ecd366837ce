-- Typed rate-limit headers of every logged submission (attempt 0).
WITH subs AS (
  SELECT DISTINCT issue_no, logged_at AT TIME ZONE 'UTC' AS logged_at, headers['Retry-After'] AS ra, headers['X-RateLimit-Limit'] AS lim,
    headers['X-RateLimit-Remaining'] AS rem, headers['X-RateLimit-Reset'] AS rst
  FROM import_log WHERE attempt = 0
), checked AS (
  SELECT *, coalesce(ra IS NULL OR (regexp_full_match(ra, '-?[0-9]+') AND try_cast(ra AS BIGINT) IS NOT NULL), false)
        AND coalesce(lim IS NULL OR (regexp_full_match(lim, '-?[0-9]+') AND try_cast(lim AS BIGINT) IS NOT NULL), false)
        AND coalesce(rem IS NULL OR (regexp_full_match(rem, '-?[0-9]+') AND try_cast(rem AS BIGINT) IS NOT NULL), false)
        AND coalesce(rst IS NULL OR (regexp_full_match(rst, '-?[0-9]+') AND try_cast(rst AS BIGINT) IS NOT NULL), false)
        AS parse_ok
  FROM subs
)
SELECT issue_no, logged_at,
  CASE WHEN parse_ok THEN try_cast(try_cast(ra AS BIGINT) * 1000 AS INTEGER) END AS retry_after_ms,
  CASE WHEN parse_ok THEN try_cast(lim AS INTEGER) END AS rate_limit,
  CASE WHEN parse_ok THEN try_cast(rem AS INTEGER) END AS remaining,
  CASE WHEN parse_ok THEN to_timestamp(try_cast(rst AS BIGINT)) AT TIME ZONE 'UTC' END AS reset_at,
  parse_ok
FROM checked
