-- Label candidates of every live issue, in rule order, and the final label list.
live AS (
  SELECT s.issue_no, json_extract(r.payload, '$.fields') AS f
  FROM states s JOIN responses r ON r.request_key = s.request_key
  WHERE s.status = 'live'
),
rules AS (
  SELECT
    MAP {'Improvement': 'improvement', 'Suggestion': 'improvement', 'New Feature': 'improvement'} AS by_type,
    MAP {'Blocker': 'blocker', 'Critical': 'critical', 'Minor': 'quickfix', 'Trivial': 'quickfix'} AS by_priority,
    MAP {'Won''t Fix': 'wontfix', 'Out of Scope': 'wontfix', 'Cannot Reproduce': 'needinfo',
         'Incomplete': 'needinfo', 'Duplicate': 'duplicate', 'Fixed, Backport Pending': 'backport'} AS by_resolution,
    MAP {'Scaladoc Tool': 'scaladoc', 'Specification': 'spec', 'Documentation and API': 'docs',
         'Repl / Interpreter': 'repl', 'Pattern Matcher': 'patmat', 'Build, Developer Tools': 'build',
         'Enumeration': 'enum', 'Type Checker': 'typer', 'Collections': 'collections',
         'Specialization': 'specialization', 'Type Inference': 'infer', 'Reflection': 'reflection',
         'Optimizer': 'opt', 'Compiler Backend': 'backend', 'Presentation Compiler': 'interactive',
         'Eclipse Plugin (EOL)': 'interactive', 'Macros': 'macros', 'Misc Library': 'library',
         'Concurrent Library': 'library', 'XML Support': 'wrong-repo', 'Actors Library': 'wrong-repo',
         'Parser Combinators': 'wrong-repo', 'Swing Library': 'wrong-repo', 'Partest': 'build'} AS by_component,
    MAP {'low-hanging-fruit': 'quickfix', 'type-inference': 'infer', 'macro': 'macros', 'opt': 'optimizer',
         'inliner': 'optimizer', 'compiler-performance': 'performance', 'specialized': 'specialization',
         'pattern-matching': 'patmat', 'exhaustiveness': 'patmat', 'unreachability': 'patmat',
         'documentation': 'docs', 'wrong-bytecode': 'bytecode', 'verifyerror': 'bytecode',
         'soundness': 'should-not-compile', 'unsound': 'should-not-compile', 'does-not-compile': 'should-compile',
         'error-messages': 'usability', 'community': 'help wanted', 'feature': 'enhancement'} AS rewrite,
    ['access', 'annotations', 'applyDynamic', 'backend', 'backport', 'blocker', 'build', 'byname', 'bytecode',
     'case-class', 'collections', 'compiler-crash', 'crash', 'critical', 'delayedinit', 'dependent-types', 'depmet',
     'deprecation', 'docs', 'duplicate', 'enhancement', 'enum', 'erasure', 'existential', 'f-bounds',
     'has-pull-request', 'help wanted', 'implicit', 'implicit-classes', 'implicits', 'improvement', 'infer',
     'interactive', 'java-interop', 'library', 'lint', 'lub', 'macro-paradise', 'macros', 'minimized', 'mixin',
     'name-mangling', 'named-default-args', 'needinfo', 'optimizer', 'overloading', 'package-objects', 'parser',
     'patmat', 'performance', 'positions', 'quasiquotes', 'quickfix', 'reflection', 'regression', 'repl',
     'runtime-crash', 'scaladoc', 'separate-compilation', 'serialization', 'should-compile', 'should-not-compile',
     'spec', 'specialization', 'string-interpolation', 'structural-types', 'tcpoly', 'typer', 'usability',
     'valueclass', 'varargs', 'wontfix', 'wrong-repo'] AS allowed
),
candidates AS (
  SELECT issue_no,
    by_type[json_extract_string(f, '$.issuetype.name')] AS type_label,
    by_priority[json_extract_string(f, '$.priority.name')] AS priority_label,
    by_resolution[json_extract_string(f, '$.resolution.name')] AS resolution_label,
    list_filter(list_transform(coalesce(json_extract_string(f, '$.components[*].name'), []),
                lambda c: by_component[c]), lambda x: x IS NOT NULL) AS component_labels,
    list_filter(list_transform(coalesce(json_extract_string(f, '$.fixVersions[*].name'), []),
                lambda v: CASE WHEN v = 'macro-paradise' THEN 'macro-paradise' END), lambda x: x IS NOT NULL)
      AS fix_version_labels,
    coalesce(json_extract_string(f, '$.labels[*]'), []) AS own_labels,
    CASE WHEN json_type(f, '$.environment') = 'VARCHAR'
         THEN string_split(json_extract_string(f, '$.environment'), ' ') ELSE [] END AS env_words,
    rewrite, allowed
  FROM live, rules
),
finals AS (
  SELECT issue_no,
    list_filter(list_transform(
      list_concat(list_filter([type_label, priority_label, resolution_label], lambda x: x IS NOT NULL),
                  component_labels, fix_version_labels, own_labels, env_words),
      lambda x: coalesce(rewrite[x], x)), lambda x: list_contains(allowed, x)) AS labels
  FROM candidates
),
frequency AS (
  SELECT label, count(DISTINCT issue_no) AS n_issues
  FROM (SELECT issue_no, unnest(labels) AS label FROM finals) GROUP BY label
)
