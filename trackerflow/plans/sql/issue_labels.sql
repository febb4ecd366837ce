-- with: _stored, _responses, _labels
SELECT issue_no, labels FROM finals
