-- with: _stored, _responses, _issues
SELECT issue_no, display, (row_number() OVER (PARTITION BY issue_no ORDER BY display))::INTEGER AS line_pos,
  display || ' ' || string_agg(target_ref, ', ' ORDER BY pos) AS line
FROM typed_edges WHERE NOT reversed AND target_ref IS NOT NULL
GROUP BY issue_no, display
