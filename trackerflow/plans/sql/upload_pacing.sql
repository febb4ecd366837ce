-- The allowance known before each submission, and sessions that pauses of over ten minutes separate.
WITH lines AS (
  SELECT issue_no, attempt, logged_at AT TIME ZONE 'UTC' AS t, headers['Retry-After'] AS ra, headers['X-RateLimit-Limit'] AS lim,
    headers['X-RateLimit-Remaining'] AS rem, headers['X-RateLimit-Reset'] AS rst
  FROM import_log
), known AS (
  SELECT t AS known_at, try_cast(rem AS INTEGER) AS remaining, to_timestamp(try_cast(rst AS BIGINT)) AT TIME ZONE 'UTC' AS reset_at
  FROM lines WHERE list_bool_and(list_transform([ra, lim, rem, rst], lambda h:
      h IS NULL OR (regexp_full_match(h, '-?[0-9]+') AND try_cast(h AS BIGINT) IS NOT NULL))) AND try_cast(rem AS INTEGER) IS NOT NULL
), instants AS (SELECT DISTINCT t FROM lines),
begins AS (SELECT t, coalesce(t - lag(t) OVER (ORDER BY t) > INTERVAL 10 MINUTE, true) AS first FROM instants),
sessions AS (SELECT t, row_number() OVER (ORDER BY t) AS session_no FROM begins WHERE first)
SELECT s.issue_no, s.t, k.known_at, k.remaining, k.reset_at, z.session_no, z.t
FROM (SELECT DISTINCT issue_no, t FROM lines WHERE attempt = 0) s
LEFT JOIN LATERAL (
  SELECT * FROM known WHERE known_at < s.t ORDER BY known_at DESC, remaining, reset_at DESC NULLS LAST LIMIT 1) k ON true
JOIN LATERAL (SELECT * FROM sessions WHERE t <= s.t ORDER BY t DESC LIMIT 1) z ON true
