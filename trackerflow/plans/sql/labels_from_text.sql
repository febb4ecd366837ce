-- with: _stored, _responses, _labels
SELECT issue_no, list_concat(own_labels, env_words) AS candidates FROM candidates
