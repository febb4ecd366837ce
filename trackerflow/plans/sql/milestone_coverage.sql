-- with: _stored, _responses, _issues, _versions, _milestones
SELECT t.first_title AS title, count(*) AS n_issues,
  t.first_title IN (SELECT title FROM milestone_titles) AS configured,
  min(m.milestone) AS milestone, coalesce(min(m.n_numbers), 0) AS n_numbers
FROM first_titles t LEFT JOIN first_numbers m ON m.title = t.first_title
WHERE t.first_title IS NOT NULL GROUP BY t.first_title
