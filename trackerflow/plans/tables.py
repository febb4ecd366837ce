"""The derived tables of one migration, built once per plan from the input folder.

Every query reads the recorded inputs (``<folder>/<name>.parquet``) and derives
what it needs from them through this object.  A derived table is built on
first use and shared by every branch of the same plan, so a query that needs
decoded issues in five places still states one decode.

With ``materialize=True`` the decoded snapshot is written once as Parquet to the
session's shared folder and read back: the JSON of every response
is then parsed a single time however many branches read it, and the lineage
is cut so a lost executor recomputes from that table instead of the raw scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.operators import corpus as C
from trackerflow.operators import entities as E
from trackerflow.operators import export as X
from trackerflow.operators import imports as I
from trackerflow.operators import ingest as G
from trackerflow.operators import labels as L
from trackerflow.operators import mapping as M
from trackerflow.session import broadcast_if_small, prepare, stored
from trackerflow.sources.milestones import milestone_scan
from trackerflow.sources.tables import Inputs


class Tables:
    """Inputs of a folder and the tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str, cfg: MigrationConfig = DEFAULT_CONFIG,
                 materialize: bool = False, snapshot: DataFrame | None = None):
        self.spark = prepare(spark)
        self.folder = folder
        self.cfg = cfg
        self.inputs = Inputs(spark, folder)
        self.materialize = materialize
        self._snapshot = snapshot

    # ----------------------------------------------------------- inputs
    @cached_property
    def snapshot(self) -> DataFrame:
        if self._snapshot is not None:
            return self._snapshot
        return self.inputs.issue_snapshot

    @cached_property
    def user_map(self) -> DataFrame:
        """Source name -> target login; broadcast when its size is checked to be small."""
        return broadcast_if_small(self.inputs.user_map.select("name", "login"))

    @cached_property
    def team(self) -> DataFrame:
        """Distinct target logins allowed as assignees; broadcast behind the same check."""
        return broadcast_if_small(self.inputs.team_members.select("login").distinct())

    @cached_property
    def import_log(self) -> DataFrame:
        return self.inputs.import_log

    # ----------------------------------------------------------- ingest
    @cached_property
    def valid(self) -> DataFrame:
        """Snapshot rows with the parsed payload, state, reasons and usable flag."""
        return G.validated(self.snapshot, self.cfg)

    @cached_property
    def columns(self) -> DataFrame:
        """Every stored response with its status and, where it decodes, its typed fields."""
        return self._keep(G.decode_columns(self.valid))

    @cached_property
    def status(self) -> DataFrame:
        """Per stored response: state, reasons, gap-fill status and the key it names."""
        return G.statuses(self.columns)

    @cached_property
    def decoded(self) -> DataFrame:
        return self.columns.where(F.col("decodes")).drop(*G.STATUS_COLUMNS, "decodes")

    @cached_property
    def deleted(self) -> DataFrame:
        """Stored responses that confirm a deletion (the tombstones)."""
        return self.status.where(F.col("state") == "deleted").select("issue_no", "state")

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared folder when materializing; each branch then reads the columns it needs."""
        if not self.materialize:
            return df
        return stored(df, "decoded")

    @cached_property
    def bounds(self) -> tuple:
        return G.number_range(self.spark, self.snapshot)

    @cached_property
    def gaps(self) -> DataFrame:
        lo, hi = self.bounds
        if lo is None:  # an empty snapshot has an empty range
            lo, hi = 1, 0
        numbers = self.spark.range(lo, hi + 1).withColumnRenamed("id", "issue_no")
        request_key = F.concat(F.lit(self.cfg.key_prefix), F.col("issue_no").cast("string"))
        st = self.status.select("issue_no", "status", "unresolved_reason", "response_key")
        status = F.coalesce("status", F.lit("unresolved"))
        return (numbers.join(st, "issue_no", "left")
                .select("issue_no", request_key.alias("request_key"), status.alias("status"),
                        F.coalesce((F.col("status") == "live") & (F.col("response_key") != request_key),
                                   F.lit(False)).alias("is_moved"),
                        F.when(status == "unresolved",
                               F.coalesce("unresolved_reason", F.lit("missing"))).alias("reason")))

    @cached_property
    def exported(self) -> DataFrame:
        """Numbers that get a payload: live issues and tombstones."""
        return self.gaps.where(F.col("status").isin("live", "deleted"))

    # ----------------------------------------------------------- entities
    @cached_property
    def users(self) -> DataFrame:
        return E.user_rows(self.decoded)

    @cached_property
    def user_dim(self) -> DataFrame:
        return E.user_dim(self.users)

    @cached_property
    def identity(self) -> DataFrame:
        return M.user_identity(self.user_dim, self.user_map)

    @cached_property
    def people(self) -> DataFrame:
        """Per user: winning name, display name, email and payload display text.

        Comments and issues join it by author, editor and reporter, keys that
        are heavily skewed (one account writes a tenth of the comments), so it
        is broadcast when its row count is within the bound: the comments are
        then never shuffled by user at all.
        """
        return broadcast_if_small(X.identities(self.user_dim, self.identity))

    @cached_property
    def versions(self) -> DataFrame:
        return E.version_rows(self.decoded, self.cfg)

    @cached_property
    def version_dim(self) -> DataFrame:
        return E.version_dim(self.versions)

    @cached_property
    def versions_in_use(self) -> DataFrame:
        return E.versions_in_use(self.versions)

    @cached_property
    def comments(self) -> DataFrame:
        return E.comment_rows(self.decoded)

    @cached_property
    def attachments(self) -> DataFrame:
        return E.attachment_rows(self.decoded)

    @cached_property
    def edges(self) -> DataFrame:
        return E.link_edges(self.decoded, self.cfg)

    # ----------------------------------------------------------- mapping
    @cached_property
    def milestone_scan(self) -> DataFrame:
        return milestone_scan(self.inputs.milestone_pages)

    @cached_property
    def assignees(self) -> DataFrame:
        # issues join it by assignee, a skewed key: broadcast within the bound
        logins = broadcast_if_small(M.assignee_logins(self.identity, self.team))
        return M.assignee_resolve(self.decoded, logins)

    @cached_property
    def first_milestones(self) -> DataFrame:
        """Per listed title, the first milestone number; broadcast behind a size check."""
        return broadcast_if_small(M.first_milestones(self.milestone_scan))

    @cached_property
    def milestones(self) -> DataFrame:
        return M.milestone_assign(self.decoded, self.first_milestones, self.cfg)

    @cached_property
    def milestone_catalog(self) -> DataFrame:
        return M.milestone_catalog(self.inputs.milestone_titles, self.versions_in_use)

    # ----------------------------------------------------------- labels
    @cached_property
    def labels(self) -> DataFrame:
        return L.issue_labels(self.decoded, self.cfg)

    # ----------------------------------------------------------- corpus
    @cached_property
    def corpus(self) -> DataFrame:
        return C.body_corpus(self.decoded, self.deleted)

    @cached_property
    def converted(self) -> DataFrame:
        return C.corpus_to_markdown(self.corpus, self.user_map, self.cfg)

    # ----------------------------------------------------------- export
    @cached_property
    def header(self) -> DataFrame:
        return X.issue_header(self.decoded, self.deleted, self.user_map,
                              self.assignees, self.milestones, self.cfg)

    @cached_property
    def provenance(self) -> DataFrame:
        titles = broadcast_if_small(self.version_dim.select("self", "title"))
        return X.provenance_comment(self.decoded, self.versions, titles, self.people,
                                    self.assignees, self.cfg)

    @cached_property
    def rendered(self) -> DataFrame:
        return X.comment_render(self.comments, self.people, self.user_map, self.cfg)

    @cached_property
    def payloads(self) -> DataFrame:
        return X.issue_export(self.header, self.provenance, self.rendered)

    # ----------------------------------------------------------- imports
    @cached_property
    def reconciled(self) -> DataFrame:
        return I.import_reconcile(self.exported, self.import_log)
