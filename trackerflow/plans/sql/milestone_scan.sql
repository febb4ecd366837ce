-- with: _milestones
SELECT page, pos, number, title, state, description, created_at, updated_at, closed_at, due_on FROM scan
