"""Import payloads: header fields, rendered comments, the provenance comment, and
the ordered JSON-lines files the uploader reads.

Everything per issue is keyed by ``issue_no``; the joins that assemble a
payload all shuffle on that one key, so Spark reuses the partitioning across
them.  Comments are grouped per issue only once, at the end, because the
payload must hold all of an issue's comments together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.functions.columns import EPOCH, iso_instant, medium_utc
from trackerflow.functions.ordering import running_total
from trackerflow.operators import corpus as C
from trackerflow.operators import entities as E
from trackerflow.operators.labels import final_labels
from trackerflow.session import stored



class UnresolvedRange(Exception):
    """Raised when an export range contains numbers without a usable response."""


def identities(users: DataFrame, identity: DataFrame) -> DataFrame:
    """Per self: the winning name, display name and email, and the payload display text."""
    return users.select("self", "name", "display_name", "email").join(
        identity.select("self", "display"), "self")


def _descriptions(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "issue_no", F.when(F.col("description_state") == "absent", F.lit(C.WASTEBASKET))
        .otherwise(F.col("description")).alias("body"))


def issue_header(decoded: DataFrame, valid: DataFrame, user_map: DataFrame, assignees: DataFrame,
                 milestones: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The nine header fields of every live issue and tombstone."""
    desc = C.with_markdown(_descriptions(decoded), user_map, ["issue_no"], cfg, "body_md")
    live = (decoded.select(
        "issue_no", "issue_key", F.col("summary").alias("title"), "description_state",
        F.col("created").alias("created_at"), F.col("resolution_date").alias("closed_at"),
        F.col("updated").alias("updated_at"), (F.col("status") == cfg.closed_status).alias("closed"),
        final_labels(cfg).alias("labels"))
        .join(desc.select("issue_no", "body_md"), "issue_no", "left")
        .join(assignees.select("issue_no", "assignee"), "issue_no", "left")
        .join(milestones.select("issue_no", "milestone"), "issue_no", "left")
        .select("issue_no", "title",
                F.coalesce(F.col("body_md"), F.concat(F.lit("(No description for "), F.col("issue_key"),
                                                      F.lit(".)"))).alias("body"),
                "created_at", "closed_at", "updated_at", "assignee", "milestone", "closed", "labels"))
    epoch = F.to_timestamp(F.lit(EPOCH))
    tomb = valid.where(F.col("state") == "deleted").select(
        "issue_no", F.lit("(Issue was deleted)").alias("title"), F.lit(C.WASTEBASKET).alias("body"),
        epoch.alias("created_at"), epoch.alias("closed_at"), epoch.alias("updated_at"),
        F.lit(None).cast("string").alias("assignee"), F.lit(None).cast("int").alias("milestone"),
        F.lit(True).alias("closed"), F.array().cast("array<string>").alias("labels"))
    return live.unionByName(tomb)


def comment_render(comments: DataFrame, people: DataFrame, user_map: DataFrame,
                   cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each comment as '<author> said<note>:' + newline + its Markdown, dated at its creation."""
    a = people.select(F.col("self").alias("a_self"), F.struct("name", "display_name", "email").alias("a_who"),
                      F.col("display").alias("a_display"))
    e = people.select(F.col("self").alias("e_self"), F.struct("name", "display_name", "email").alias("e_who"),
                      F.col("display").alias("e_display"))
    base = comments.select("issue_no", "pos", "body", "created", "updated",
                           F.col("author.self").alias("a_self"), F.col("update_author.self").alias("e_self"))
    joined = base.join(a, "a_self", "left").join(e, "e_self", "left")
    edited_on = medium_utc("updated")
    note = (F.when(F.col("updated") == F.col("created"), F.lit(""))
            .when(F.col("a_who").eqNullSafe(F.col("e_who")), F.concat(F.lit(" (edited on "), edited_on, F.lit(")")))
            .otherwise(F.concat(F.lit(" (edited by "), F.col("e_display"), F.lit(" on "), edited_on, F.lit(")"))))
    md = C.with_markdown(joined.withColumn("note", note), user_map, ["issue_no", "pos"], cfg)
    return md.select("issue_no", "pos", F.concat(F.col("a_display"), F.lit(" said"), F.col("note"), F.lit(":\n"),
                                                  F.col("markdown")).alias("body"),
                     F.col("created").alias("created_at"))


def provenance_comment(decoded: DataFrame, versions: DataFrame, version_dim: DataFrame, people: DataFrame,
                       assignees: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first comment of each live issue: origin, reporter, fallback assignee, versions,
    cross references and attachments, one line each when it has content."""
    titles = (versions.select("issue_no", "kind", "pos", "self")
              .join(version_dim.select("self", F.col("title").alias("t")), "self", "left")
              .groupBy("issue_no")
              .agg(F.array_sort(F.collect_list(F.struct((F.col("kind") == "affected").alias("k"), "pos", "t")))
                   .alias("vs")))
    affected = F.transform(F.filter("vs", lambda x: x["k"]), lambda x: x["t"])
    fixes = F.transform(F.filter("vs", lambda x: ~x["k"]), lambda x: x["t"])
    reporter = people.select(F.col("self").alias("r_self"), F.col("display").alias("r_display"))
    att_lines = F.transform("attachments", lambda a: F.concat(F.lit(" - "), E.attachment_line(
        a["filename"], a["content"], F.try_to_timestamp(a["created"], F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]Z")),
        a["size"])))
    base = decoded.select(
        "issue_no", "issue_key", "created", F.col("reporter.self").alias("r_self"),
        F.transform(E.cross_ref_lines(E.link_array(cfg)), lambda l: l["line"]).alias("xrefs"),
        F.when(F.size("attachments") > 0, F.concat(F.array(F.lit("Attachments:")), att_lines))
        .otherwise(F.array().cast("array<string>")).alias("att"))
    joined = (base.join(reporter, "r_self", "left")
              .join(assignees.select("issue_no", "fallback_line"), "issue_no", "left")
              .join(titles, "issue_no", "left"))
    lines = F.concat(
        F.array(F.concat(F.lit(f"Imported From: {cfg.base_url}/browse/"), F.col("issue_key"), F.lit("?orig=1")),
                F.concat(F.lit("Reporter: "), F.col("r_display"))),
        F.array_compact(F.array(
            "fallback_line",
            F.when(F.size(F.coalesce(affected, F.array())) > 0,
                   F.concat(F.lit("Affected Versions: "), F.array_join(affected, ", "))),
            F.when(F.size(F.coalesce(fixes, F.array())) > 1,
                   F.concat(F.lit("Other Milestones: "), F.array_join(F.slice(fixes, 2, 1 << 30), ", "))))),
        "xrefs", "att")
    return joined.select("issue_no", F.concat(F.lit("\n"), F.array_join(lines, "\n")).alias("body"),
                         F.col("created").alias("created_at"))


def issue_export(header: DataFrame, provenance: DataFrame, rendered: DataFrame) -> DataFrame:
    """One JSON payload per live issue or tombstone: header, then the provenance comment
    and the rendered comments in source order."""
    cm = (provenance.select("issue_no", F.lit(-1).alias("pos"), "body", "created_at")
          .unionByName(rendered.select("issue_no", "pos", "body", "created_at"))
          .groupBy("issue_no")
          .agg(F.array_sort(F.collect_list(F.struct("pos", "body", "created_at"))).alias("cs")))
    comments = F.transform(F.coalesce("cs", F.array()), lambda c: F.struct(
        c["body"].alias("body"), iso_instant(c["created_at"]).alias("created_at")))
    issue = F.struct(F.col("title"), F.col("body"), iso_instant("created_at").alias("created_at"),
                     iso_instant("closed_at").alias("closed_at"), iso_instant("updated_at").alias("updated_at"),
                     "assignee", "milestone", "closed", "labels")
    return (header.join(cm, "issue_no", "left")
            .select("issue_no", F.to_json(F.struct(issue.alias("issue"), comments.alias("comments"))).alias("payload"),
                    F.size(F.coalesce("cs", F.array())).alias("n_comments")))


def export_slice(gaps: DataFrame, start: int, stop: int) -> DataFrame:
    """Positions [start, stop) (zero-based), i.e. numbers start < n <= stop, in number order."""
    return (gaps.where((F.col("issue_no") > start) & (F.col("issue_no") <= stop))
            .select("issue_no", (F.col("issue_no") - F.lit(start)).alias("seq"), "status"))


def unresolved_in(gaps: DataFrame, start: int, stop: int) -> list[tuple[int, int]]:
    """All unresolved numbers of a range, as runs of consecutive numbers (first, last)."""
    bad = export_slice(gaps, start, stop).where(F.col("status") == "unresolved").select("issue_no")

    def edges(step: int) -> list[int]:
        beside = bad.select((F.col("issue_no") + step).alias("issue_no"))
        return sorted(r["issue_no"] for r in bad.join(beside, "issue_no", "left_anti").collect())

    return list(zip(edges(1), edges(-1)))


def refuse_unresolved(gaps: DataFrame, start: int, stop: int) -> None:
    """Raise :class:`UnresolvedRange`, naming every unresolved number, if the range holds any."""
    bad = unresolved_in(gaps, start, stop)
    if bad:
        named = ", ".join(str(a) if a == b else f"{a}-{b}" for a, b in bad)
        raise UnresolvedRange(f"range ({start}, {stop}] has unresolved numbers: {named}")


def clean_ranges(gaps: DataFrame, start: int, stop: int) -> DataFrame:
    """``issue_no, range_from``: each number with a payload, and the first number of its run without unresolved ones."""
    good = export_slice(gaps, start, stop).where(F.col("status") != "unresolved").select("issue_no")
    before = good.select((F.col("issue_no") + 1).alias("issue_no"), F.lit(0).alias("first"))
    marked = good.join(before, "issue_no", "left").withColumn("first", F.coalesce("first", F.lit(1)))
    runs = running_total(marked, ["issue_no"], F.col("first"), "run")
    return runs.join(runs.where("first = 1").select("run", F.col("issue_no").alias("range_from")), "run").select("issue_no", "range_from")


def range_sink(payloads: DataFrame, ranges: DataFrame, path: str) -> DataFrame:
    """Write the payloads of each clean range as ordered JSON lines in a folder of its own.

    Lines read in file-name order are the range's payloads in ascending number.
    Returns the written rows: issue_no, range_from, seq and payload.
    """
    rows = stored(payloads.join(ranges, "issue_no").select(
        "issue_no", "range_from", (F.col("issue_no") - F.col("range_from") + 1).alias("seq"), "payload"), "range-payloads")
    (rows.repartitionByRange("range_from", "issue_no").sortWithinPartitions("range_from", "issue_no")
     .select("range_from", "payload").write.mode("errorifexists").partitionBy("range_from").text(path))
    return rows


def payload_sink(spark: SparkSession, payloads: DataFrame, gaps: DataFrame, start: int, stop: int,
                 path: str, partitions: int | None = None, extra: tuple = ()) -> DataFrame:
    """Write the payloads of numbers start < n <= stop as ordered JSON lines under ``path``.

    Refuses (raises :class:`UnresolvedRange`) when the range holds an unresolved
    number, before anything is written.  The payloads are computed once into a
    numbered Parquet table beside the text (``<path>-table``); the text files
    are range-partitioned by number and sorted inside, so their lines read in
    file-name order are the payloads in ascending number.  Returns the written
    rows: issue_no, seq (1-based over the output), payload and ``extra`` columns.
    """
    refuse_unresolved(gaps, start, stop)
    lo = gaps.agg(F.min("issue_no")).first()[0]
    first = max(start + 1, lo if lo is not None else start + 1)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rstrip("/") + "-table"
    (payloads.where((F.col("issue_no") > start) & (F.col("issue_no") <= stop))
     .select("issue_no", (F.col("issue_no") - F.lit(first) + 1).alias("seq"), "payload", *extra)
     .repartitionByRange(n, "issue_no").sortWithinPartitions("issue_no")
     .write.mode("errorifexists").parquet(table))
    written = spark.read.parquet(table)
    (written.repartitionByRange(n, "issue_no").sortWithinPartitions("issue_no")
     .select("payload").write.mode("errorifexists").text(path))
    return written


def catalog_records(catalog: DataFrame, spark: SparkSession, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Milestone and allowed-label creation records: kind, name and the JSON record."""
    ms = catalog.select(F.lit("milestone").alias("kind"), F.col("title").alias("name"), F.to_json(F.struct(
        "title", "state", "description", F.date_format("due_on", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("due_on")))
        .alias("record"))
    labels = spark.createDataFrame([(x,) for x in cfg.allowed_labels], "name string").select(
        F.lit("label").alias("kind"), "name", F.to_json(F.struct("name")).alias("record"))
    return ms.unionByName(labels)


def catalog_sink(records: DataFrame, path: str) -> DataFrame:
    """Write the records as JSON text partitioned by kind; return what was written."""
    records.select("record", "kind").write.mode("errorifexists").partitionBy("kind").text(path)
    written = records.sparkSession.read.text(path)
    return written.select("kind", F.get_json_object("value", "$.name").alias("n"),
                          F.get_json_object("value", "$.title").alias("t"), F.col("value").alias("record")
                          ).select("kind", F.coalesce("t", "n").alias("name"), "record")


# Issue numbers per partition of the payload table: an upsert rewrites only the
# partitions holding the numbers it changes.
PAYLOAD_BLOCK = 100_000


def write_payload_table(payloads: DataFrame, path: str) -> None:
    """Write (issue_no, payload) partitioned by blocks of consecutive numbers."""
    (payloads.select("issue_no", "payload", F.floor(F.col("issue_no") / PAYLOAD_BLOCK).alias("block"))
     .repartitionByRange("block", "issue_no").sortWithinPartitions("block", "issue_no")
     .write.mode("errorifexists").partitionBy("block").parquet(path))


def upsert_payloads_in_place(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Update a payload table written by :func:`write_payload_table` in this run.

    Only the blocks that hold a new number are read, merged and rewritten
    (dynamic partition overwrite); the others stay as they are.  Returns every
    number of the table after the update with its change: 'inserted',
    'updated', 'unchanged' (same payload text; the generator is deterministic,
    so equal JSON gives equal text) or 'kept' (not re-exported).
    """
    incoming = new.select("issue_no", F.col("payload").alias("new_payload"),
                          F.floor(F.col("issue_no") / PAYLOAD_BLOCK).alias("block"))
    current = spark.read.parquet(path)
    touched = current.join(incoming.select("block").distinct(), "block", "left_semi")
    merged = touched.join(incoming, ["block", "issue_no"], "full").select(
        "block", "issue_no", F.coalesce("new_payload", "payload").alias("payload"),
        F.when(F.col("payload").isNull(), "inserted").when(F.col("new_payload").isNull(), "kept")
        .when(F.col("payload") == F.col("new_payload"), "unchanged").otherwise("updated").alias("change"))
    merged = stored(merged, "upserted")  # the files that it was read from are about to be replaced
    (merged.select("issue_no", "payload", "block").repartitionByRange("block", "issue_no").sortWithinPartitions("block", "issue_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(path))
    changes = merged.select("issue_no", "change")
    return (spark.read.parquet(path).join(changes, "issue_no", "left")
            .select("issue_no", "payload", F.coalesce("change", F.lit("kept")).alias("change")))
