-- with: _candidates, _responses
, cand AS (
  SELECT m.request_key, m.source, m.attempt, m.fetched_at, s.payload,
    (r.state = 'deleted' OR (r.state = 'ok' AND r.cid NOT IN (SELECT cid FROM rejected))) AS usable
  FROM candidate_meta m JOIN responses r ON r.cid = m.cid JOIN stored_rows s ON s.cid = m.cid
), instants AS (SELECT DISTINCT request_key, CASE WHEN source = 'fetched' THEN fetched_at END AS t FROM cand),
held AS (
  SELECT i.request_key, i.t, first(struct_pack(source := c.source, usable := c.usable, payload := c.payload) ORDER BY
      CASE WHEN c.source = 'stored' AND c.usable THEN 1 WHEN c.source = 'fetched' AND c.usable THEN 2 WHEN c.source = 'fetched' THEN 3 ELSE 4 END,
      CASE WHEN c.usable THEN epoch_us(c.fetched_at) ELSE -epoch_us(c.fetched_at) END, CASE WHEN c.usable THEN c.attempt ELSE -c.attempt END,
      c.payload) AS r
  FROM instants i JOIN cand c ON c.request_key = i.request_key AND (c.source = 'stored' OR c.fetched_at <= i.t)
  GROUP BY i.request_key, i.t
), changes AS (
  SELECT *, lag(r) OVER (PARTITION BY request_key ORDER BY t NULLS FIRST) AS before FROM held
)
SELECT request_key, (row_number() OVER w)::INTEGER AS seq, try_cast(regexp_extract(request_key, '[^-]*$') AS BIGINT) AS issue_no,
  t AS valid_from, lead(t) OVER w AS valid_to, r.source, r.usable, r.payload
FROM changes WHERE r IS DISTINCT FROM before WINDOW w AS (PARTITION BY request_key ORDER BY t NULLS FIRST)
