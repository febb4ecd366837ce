-- with: _candidates, _responses
, cand AS (
  SELECT m.request_key, m.source, m.attempt, m.fetched_at, s.payload,
    (r.state = 'deleted' OR (r.state = 'ok' AND r.cid NOT IN (SELECT cid FROM rejected))) AS usable
  FROM candidate_meta m JOIN responses r ON r.cid = m.cid JOIN stored_rows s ON s.cid = m.cid
), per_key AS (
  SELECT request_key,
    bool_or(source = 'stored' AND usable) AS stored_usable,
    bool_or(source = 'fetched' AND usable) AS fetched_usable,
    bool_or(source = 'fetched') AS fetched_any,
    first(payload) FILTER (WHERE source = 'stored') AS stored_payload,
    first(usable) FILTER (WHERE source = 'stored') AS stored_flag,
    first(payload ORDER BY fetched_at, attempt, payload) FILTER (WHERE source = 'fetched' AND usable) AS first_usable,
    first(payload ORDER BY fetched_at DESC, attempt DESC, payload) FILTER (WHERE source = 'fetched') AS latest,
    first(usable ORDER BY fetched_at DESC, attempt DESC, payload) FILTER (WHERE source = 'fetched') AS latest_flag
  FROM cand GROUP BY request_key
)
SELECT request_key, try_cast(regexp_extract(request_key, '[^-]*$') AS BIGINT) AS issue_no,
  CASE WHEN stored_usable THEN stored_payload WHEN fetched_usable THEN first_usable
       WHEN fetched_any THEN latest ELSE stored_payload END AS payload,
  CASE WHEN stored_usable THEN 'stored' WHEN fetched_usable OR fetched_any THEN 'fetched' ELSE 'stored' END AS source,
  CASE WHEN stored_usable OR fetched_usable THEN true WHEN fetched_any THEN latest_flag ELSE stored_flag END AS usable
FROM per_key
