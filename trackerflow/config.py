"""Migration settings and the fixed rule tables of the label and link mapping.

Everything the migration hard-codes lives here so that a deployment can change
it without touching operator code.  The rule tables are data: each one is a
plain mapping stated in natural order.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Issue type, priority and resolution names that give a label (exact names).
TYPE_LABELS = {
    "Improvement": "improvement",
    "Suggestion": "improvement",
    "New Feature": "improvement",
}

PRIORITY_LABELS = {
    "Blocker": "blocker",
    "Critical": "critical",
    "Minor": "quickfix",
    "Trivial": "quickfix",
}

RESOLUTION_LABELS = {
    "Won't Fix": "wontfix",
    "Cannot Reproduce": "needinfo",
    "Duplicate": "duplicate",
    "Incomplete": "needinfo",
    "Out of Scope": "wontfix",
    "Fixed, Backport Pending": "backport",
}

# Component names that give a label (24 names).
COMPONENT_LABELS = {
    "Scaladoc Tool": "scaladoc",
    "Specification": "spec",
    "Documentation and API": "docs",
    "Repl / Interpreter": "repl",
    "Pattern Matcher": "patmat",
    "Build, Developer Tools": "build",
    "Enumeration": "enum",
    "Type Checker": "typer",
    "Collections": "collections",
    "Specialization": "specialization",
    "Type Inference": "infer",
    "Reflection": "reflection",
    "Optimizer": "opt",
    "Compiler Backend": "backend",
    "Presentation Compiler": "interactive",
    "Macros": "macros",
    "Misc Library": "library",
    "Concurrent Library": "library",
    "XML Support": "wrong-repo",
    "Actors Library": "wrong-repo",
    "Parser Combinators": "wrong-repo",
    "Swing Library": "wrong-repo",
    "Partest": "build",
    "Eclipse Plugin (EOL)": "interactive",
}

# Raw fix-version names that give a label.
FIX_VERSION_LABELS = {
    "macro-paradise": "macro-paradise",
}

# One-time label rewrites (19 synonyms), applied before the allow-list.
LABEL_REWRITES = {
    "low-hanging-fruit": "quickfix",
    "type-inference": "infer",
    "macro": "macros",
    "opt": "optimizer",
    "inliner": "optimizer",
    "compiler-performance": "performance",
    "specialized": "specialization",
    "pattern-matching": "patmat",
    "exhaustiveness": "patmat",
    "unreachability": "patmat",
    "documentation": "docs",
    "wrong-bytecode": "bytecode",
    "verifyerror": "bytecode",
    "soundness": "should-not-compile",
    "unsound": "should-not-compile",
    "does-not-compile": "should-compile",
    "error-messages": "usability",
    "community": "help wanted",
    "feature": "enhancement",
}

# Labels that exist on the target tracker (73 labels, alphabetical).
ALLOWED_LABELS = (
    "access", "annotations", "applyDynamic", "backend", "backport", "blocker",
    "build", "byname", "bytecode", "case-class", "collections", "compiler-crash",
    "crash", "critical", "delayedinit", "dependent-types", "depmet", "deprecation",
    "docs", "duplicate", "enhancement", "enum", "erasure", "existential",
    "f-bounds", "has-pull-request", "help wanted", "implicit", "implicit-classes",
    "implicits", "improvement", "infer", "interactive", "java-interop", "library",
    "lint", "lub", "macro-paradise", "macros", "minimized", "mixin",
    "name-mangling", "named-default-args", "needinfo", "optimizer", "overloading",
    "package-objects", "parser", "patmat", "performance", "positions",
    "quasiquotes", "quickfix", "reflection", "regression", "repl", "runtime-crash",
    "scaladoc", "separate-compilation", "serialization", "should-compile",
    "should-not-compile", "spec", "specialization", "string-interpolation",
    "structural-types", "tcpoly", "typer", "usability", "valueclass", "varargs",
    "wontfix", "wrong-repo",
)

# Known issue link types: name -> (inward text, outward text, display name).
LINK_TYPES = {
    "Relates": ("relates to", "relates to", "See"),
    "Duplicate": ("is duplicated by", "duplicates", "Duplicates"),
    "Blocks": ("is blocked by", "blocks", "Blocks"),
    "Cloners": ("is cloned by", "clones", "Clones"),
    "Mention": ("is mentioned by", "mentions", "See"),
}

# The fields an issue response may carry; any other name fails decoding.
KNOWN_FIELDS = (
    "project", "issuekey", "summary", "reporter", "creator", "created", "updated",
    "lastViewed", "issuetype", "priority", "status", "assignee", "description",
    "environment", "resolution", "resolutiondate", "duedate", "versions",
    "fixVersions", "labels", "issuelinks", "components", "comment", "attachment",
    "votes", "watches", "customfield_10005", "customfield_10101",
    "customfield_10106", "customfield_10200", "customfield_10201",
    "customfield_10202", "subtasks", "workratio",
)

# Fields the export reads without a default: an issue lacking one is rejected.
REQUIRED_FIELDS = (
    "reporter", "created", "updated", "issuetype", "priority", "status",
    "assignee", "environment", "resolution", "resolutiondate", "labels",
    "issuelinks", "components",
)

# Order in which user roles are listed and ranked.
USER_ROLES = (
    "reporter", "creator", "assignee", "cc", "comment_author", "comment_editor",
    "attachment_author",
)


@dataclass(frozen=True)
class MigrationConfig:
    """Settings of one migration.

    key_prefix       project key of the source tracker, with its dash
    base_url         web address of the source tracker
    version_prefix   product name dropped from version names to form titles
    closed_status    status name that closes an issue (compared exactly)
    default_code_language  fence tag of a ``{code}`` block without a language
    deleted_marker   errorMessages entry that confirms a deletion
    """

    key_prefix: str = "KX-"
    base_url: str = "https://tracker.example.test"
    version_prefix: str = "Koru "
    closed_status: str = "CLOSED"
    default_code_language: str = "scala"
    deleted_marker: str = "Issue Does Not Exist"
    extra_fields: tuple = ()
    type_labels: dict = field(default_factory=lambda: dict(TYPE_LABELS))
    priority_labels: dict = field(default_factory=lambda: dict(PRIORITY_LABELS))
    resolution_labels: dict = field(default_factory=lambda: dict(RESOLUTION_LABELS))
    component_labels: dict = field(default_factory=lambda: dict(COMPONENT_LABELS))
    fix_version_labels: dict = field(default_factory=lambda: dict(FIX_VERSION_LABELS))
    label_rewrites: dict = field(default_factory=lambda: dict(LABEL_REWRITES))
    allowed_labels: tuple = ALLOWED_LABELS
    link_types: dict = field(default_factory=lambda: dict(LINK_TYPES))

    @property
    def known_fields(self) -> tuple:
        return KNOWN_FIELDS + tuple(self.extra_fields)

    @property
    def browse_url(self) -> str:
        """Prefix of a browse link to an issue of the source project."""
        return f"{self.base_url}/browse/{self.key_prefix}"

    def issue_url(self, request_key: str) -> str:
        return f"{self.base_url}/rest/api/latest/issue/{request_key}?expand=changelog"


DEFAULT_CONFIG = MigrationConfig()
