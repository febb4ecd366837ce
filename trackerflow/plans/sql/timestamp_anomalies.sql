-- with: _stored, _responses, _issues, _comments
SELECT issue_no, 'updated_before_created' AS kind, 0 AS pos,
  trunc(epoch_us(updated - created) / 1000000)::BIGINT AS delta_seconds
FROM issue_times WHERE updated < created
UNION ALL
SELECT issue_no, 'resolved_before_created', 0, trunc(epoch_us(resolved - created) / 1000000)::BIGINT
FROM issue_times WHERE resolved < created
UNION ALL
SELECT c.issue_no, 'comment_before_issue', c.pos, trunc(epoch_us(c.created - i.created) / 1000000)::BIGINT
FROM comment_times c JOIN issue_times i ON i.issue_no = c.issue_no WHERE c.created < i.created
UNION ALL
SELECT issue_no, 'comment_edit_before_created', pos, trunc(epoch_us(updated - created) / 1000000)::BIGINT
FROM comment_times WHERE updated < created
