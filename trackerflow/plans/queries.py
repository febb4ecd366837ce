"""Table-level queries: each takes a session and the folder of input tables and
returns one DataFrame.

These are the building blocks of the migration jobs in :mod:`trackerflow.plans.jobs`,
exposed one by one so that each can be inspected, audited or written on its
own.  Nothing here collects data to the driver; the only driver-side values
are the number range of the snapshot (one aggregate row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.operators import audits as A
from trackerflow.operators import corpus as C
from trackerflow.operators import entities as E
from trackerflow.operators import export as X
from trackerflow.operators import imports as I
from trackerflow.operators import ingest as G
from trackerflow.operators import labels as L
from trackerflow.operators import mapping as M
from trackerflow.operators import similarity as S
from trackerflow.operators import trends
from trackerflow.plans.tables import Tables
from trackerflow.session import stored


def tables(spark: SparkSession, folder: str) -> Tables:
    """The folder's tables; the decoded snapshot is written once and shared by all branches."""
    return Tables(spark, folder, materialize=True)


def single(spark: SparkSession, folder: str) -> Tables:
    """The folder's tables for a plan that reads the decoded snapshot in one branch only:
    nothing is written, and columns the query does not use are never decoded."""
    return Tables(spark, folder)


# ---------------------------------------------------------------- ingest
def response_classify(spark: SparkSession, folder: str) -> DataFrame:
    """State of every stored response: ok, deleted, error or malformed."""
    t = tables(spark, folder)
    return G.response_classify(t.snapshot, t.cfg)


def issue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every reason an 'ok' response cannot be decoded, one row per (issue, field, reason).

    The rows are written to a quarantine table and read back from it.
    """
    t = tables(spark, folder)
    return stored(G.issue_rejects(t.snapshot, t.cfg), "quarantine")


def issue_core(spark: SparkSession, folder: str) -> DataFrame:
    """Flat table of decoded issues with the documented defaults and the closed flag."""
    t = single(spark, folder)
    return G.issue_core(t.decoded, t.cfg)


def issue_extra_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The known source fields of decoded issues that no other table shows."""
    return G.extra_fields(single(spark, folder).valid)


def export_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How many issues and values each source field loses because the payloads leave it out."""
    return G.export_losses(single(spark, folder).valid)


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """One row per number of the snapshot's range: live, deleted or unresolved."""
    return single(spark, folder).gaps.select("issue_no", "request_key", "status", "is_moved")


def fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers without a usable stored response, with the reason and the download URL."""
    t = single(spark, folder)
    return worklist(t)


def worklist(t: Tables) -> DataFrame:
    url = F.concat(F.lit(f"{t.cfg.base_url}/rest/api/latest/issue/"), F.col("request_key"),
                   F.lit("?expand=changelog"))
    return (t.gaps.where(F.col("status") == "unresolved")
            .select("issue_no", "request_key", "reason", url.alias("url")))


def export_slice(spark: SparkSession, folder: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """Positions [start, stop) in number order; by default the whole range."""
    t = single(spark, folder)
    stop = (t.bounds[1] or 0) if stop is None else stop
    return X.export_slice(t.gaps, start, stop)


# ---------------------------------------------------------------- unnesting
def user_rows(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).users


def version_rows(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).versions.select(*E.VERSION_COLUMNS)


def comment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).comments


def attachment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).attachments


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).edges


def assignee_rows(spark: SparkSession, folder: str) -> DataFrame:
    return E.assignee_rows(single(spark, folder).decoded)


# ---------------------------------------------------------------- dimensions
def user_dim(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).user_dim


def version_dim(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).version_dim.select(
        "self", "name", "title", "description", "release_date", "archived", "released", "n_issues")


def versions_in_use(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).versions_in_use


def cross_refs(spark: SparkSession, folder: str) -> DataFrame:
    t = single(spark, folder)
    return E.cross_refs(t.decoded, t.cfg)


def body_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).corpus


# ---------------------------------------------------------------- labels
def labels_from_fields(spark: SparkSession, folder: str) -> DataFrame:
    t = single(spark, folder)
    return L.labels_from_fields(t.decoded, t.cfg)


def labels_from_lists(spark: SparkSession, folder: str) -> DataFrame:
    t = single(spark, folder)
    return L.labels_from_lists(t.decoded, t.cfg)


def labels_from_text(spark: SparkSession, folder: str) -> DataFrame:
    return L.labels_from_text(single(spark, folder).decoded)


def issue_labels(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).labels


def label_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_frequency(single(spark, folder).labels)


def label_census_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Issues per final label and year of creation, to see how the use of labels drifts."""
    t = single(spark, folder)
    return L.label_census_by_year(t.decoded, t.cfg)


def label_drops(spark: SparkSession, folder: str) -> DataFrame:
    t = single(spark, folder)
    return L.label_drops(t.decoded, t.cfg)


# ---------------------------------------------------------------- mapping
def user_identity(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).identity


def assignee_resolve(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).assignees


def milestone_scan(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).milestone_scan


def milestone_assign(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).milestones


def milestone_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).milestone_catalog


def voters_watchers(spark: SparkSession, folder: str) -> DataFrame:
    t = single(spark, folder)
    return M.voters_watchers(t.decoded, t.inputs.side_responses)


def user_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return M.user_groups(t.user_dim, t.inputs.side_responses)


# ---------------------------------------------------------------- corpus
def corpus_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_normalize(tables(spark, folder).corpus)


def corpus_to_markdown(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).converted


def conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies that the conversion changes, written to a review table and read back from it."""
    return C.conversion_audit(tables(spark, folder).converted)


def mention_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.mention_audit(t.corpus, t.user_map)


def dangling_refs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.dangling_refs(t.corpus, t.edges, t.gaps, t.cfg)


def approx_body_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.body_length_quantiles(tables(spark, folder).corpus)


# ---------------------------------------------------------------- payloads
def issue_header(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).header


def provenance_comment(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).provenance


def comment_render(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).rendered


def issue_export(spark: SparkSession, folder: str) -> DataFrame:
    """One import payload per live issue and tombstone."""
    return tables(spark, folder).payloads


# ---------------------------------------------------------------- imports
def import_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).reconciled.drop("deciding_payload")


def redirect_map(spark: SparkSession, folder: str) -> DataFrame:
    """The old and the new address of every imported issue, and whether it kept its number."""
    return I.redirect_map(single(spark, folder).reconciled)


def import_failures(spark: SparkSession, folder: str) -> DataFrame:
    return I.import_failures(single(spark, folder).reconciled)


def rate_limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.rate_limit_rows(tables(spark, folder).import_log)


def rate_limit_windows(spark: SparkSession, folder: str) -> DataFrame:
    return I.rate_limit_windows(I.rate_limit_rows(tables(spark, folder).import_log))


def upload_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """The allowance known before each submission and its upload session, to tune the uploader's pace."""
    return I.upload_pacing(tables(spark, folder).import_log)


# ---------------------------------------------------------------- audits
def user_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.user_conflicts(t.users, t.user_dim)


def unmapped_users(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.unmapped_users(t.identity, t.users)


def team_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.team_gaps(t.decoded, t.identity, t.team)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.user_activity(t.users, t.comments)


def milestone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.milestone_coverage(t.milestones, t.inputs.milestone_titles, t.milestone_scan)


def unknown_field_census(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.unknown_field_census(G.issue_rejects(t.snapshot, t.cfg))


def timestamp_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.timestamp_anomalies(t.decoded, t.comments)


def version_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.version_date_audit(single(spark, folder).version_dim)


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.duplicate_clusters(t.edges, t.gaps, t.cfg)


def duplicate_candidates(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Likely originals of issues that were closed as duplicates without a link to one."""
    t = tables(spark, folder)
    return S.duplicate_candidates(t.decoded, t.edges, k)


def login_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Target logins that resemble users without one, to complete the user map."""
    t = single(spark, folder)
    logins = t.inputs.user_map.select("login").union(t.inputs.team_members.select("login"))
    return S.login_suggestions(stored(t.identity, "identity"), logins)


def backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Issues opened, resolved and still open per component and month, to see where the backlog grows."""
    return trends.backlog_by_month(tables(spark, folder).decoded)


def time_to_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of the days until issues of each priority are resolved."""
    return trends.time_to_resolve(tables(spark, folder).decoded)


def link_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return A.link_reciprocity(t.edges, t.decoded, t.gaps, t.cfg)


def approx_monthly_commenters(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_commenters(single(spark, folder).comments)
