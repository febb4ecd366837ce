-- with: _stored, _responses, _issues
SELECT issue_no, pos, kind, target_key, reversed, display, target_ref,
  CASE WHEN reversed THEN '' ELSE display || ' ' || coalesce(target_ref, target_key) END AS text
FROM typed_edges
