-- The stored snapshot, one candidate response per requested key.
stored_rows AS (
  SELECT request_key, issue_no, request_key AS cid, payload FROM issue_snapshot
)
