-- Import outcome per issue number of the uploader's log (attempts 0 to 40, exact repeats once).
log_rows AS (
  SELECT DISTINCT issue_no, attempt, logged_at, payload, list_sort(map_entries(headers))::VARCHAR AS h
  FROM import_log WHERE attempt BETWEEN 0 AND 40
),
log_json AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM log_rows
),
log_read AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.status') = 'VARCHAR'
             AND json_type(j, '$.url') = 'VARCHAR', false) AS readable,
    json_extract_string(j, '$.status') AS status,
    try_cast(json_extract_string(j, '$.id') AS BIGINT) AS import_id
  FROM log_json
),
outcomes AS (
  SELECT issue_no,
    bool_or(attempt = 0 AND NOT readable) AS bad,
    first(attempt ORDER BY attempt, logged_at, payload) FILTER (WHERE readable AND status IN ('imported', 'failed')) AS settled_attempt,
    first(status ORDER BY attempt, logged_at, payload) FILTER (WHERE readable AND status IN ('imported', 'failed')) AS settled_status,
    bool_or(attempt = 40) AS has_last,
    first(import_id ORDER BY attempt, logged_at, payload) FILTER (WHERE readable) AS import_id,
    count(*) AS n_rows
  FROM log_read GROUP BY issue_no
),
outcome AS (
  SELECT issue_no,
    CASE WHEN bad THEN 'failed' WHEN settled_status IS NOT NULL THEN settled_status
         WHEN has_last THEN 'timed_out' ELSE 'pending' END AS outcome,
    (CASE WHEN bad THEN 0 ELSE settled_attempt END)::INTEGER AS decided_attempt,
    import_id, n_rows
  FROM outcomes
)
