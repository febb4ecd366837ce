-- with: _stored, _responses, _issues, _versions, _milestones
SELECT t.issue_no, t.first_title, m.milestone FROM first_titles t LEFT JOIN first_numbers m ON m.title = t.first_title
