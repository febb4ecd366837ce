-- with: _stored, _responses, _labels
SELECT label, n_issues, (row_number() OVER (ORDER BY n_issues DESC, label))::INTEGER AS rank FROM frequency
