-- with: _outcomes
SELECT issue_no, outcome, decided_attempt, import_id, n_rows FROM outcome
