-- with: _stored, _responses, _labels
SELECT issue_no, component_labels, fix_version_labels FROM candidates
