-- with: _stored, _responses, _issues
, forward AS (
  SELECT e.issue_no, e.pos, e.kind, substr(e.target_key, 4)::BIGINT AS target_no, i.issue_key AS source_key
  FROM edges e JOIN issues i ON i.issue_no = e.issue_no
  WHERE NOT e.reversed AND regexp_full_match(e.target_key, 'KX-[0-9]+')
    AND substr(e.target_key, 4)::BIGINT IN (SELECT issue_no FROM numbers WHERE status = 'live')
)
SELECT f.issue_no, f.pos, f.kind, f.target_no FROM forward f
WHERE NOT EXISTS (SELECT 1 FROM edges b WHERE b.issue_no = f.target_no AND b.reversed AND b.kind = f.kind
                  AND b.target_key = f.source_key)
