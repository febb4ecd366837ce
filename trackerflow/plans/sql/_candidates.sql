-- Candidate responses per requested key: the stored one and every distinct download attempt.
fetched_rows AS (
  SELECT DISTINCT request_key, attempt, fetched_at, payload FROM fetch_log
),
candidate_meta AS (
  SELECT 's|' || request_key AS cid, request_key, 'stored' AS source, NULL::INTEGER AS attempt,
    NULL::TIMESTAMPTZ AS fetched_at FROM issue_snapshot
  UNION ALL
  SELECT 'f|' || request_key || '|' || attempt || '|' || epoch_us(fetched_at) || '|' || md5(payload),
    request_key, 'fetched', attempt, fetched_at FROM fetched_rows
),
stored_rows AS (
  SELECT request_key, issue_no, 's|' || request_key AS cid, payload FROM issue_snapshot
  UNION ALL
  SELECT request_key, try_cast(regexp_extract(request_key, '[^-]*$') AS BIGINT),
    'f|' || request_key || '|' || attempt || '|' || epoch_us(fetched_at) || '|' || md5(payload), payload
  FROM fetched_rows
)
