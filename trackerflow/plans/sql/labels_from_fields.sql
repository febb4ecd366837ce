-- with: _stored, _responses, _labels
SELECT issue_no, type_label, priority_label, resolution_label,
  list_filter([type_label, priority_label, resolution_label], lambda x: x IS NOT NULL) AS labels
FROM candidates
