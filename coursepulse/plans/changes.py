"""Deleted and renumbered keys, carried through every table that refers to them.

Parquet tables declare no foreign keys, so the cascades of the inventory and the
placement tables are written out here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyChanges:
    """What happens to some keys of one table."""

    renumbered: Mapping[int, int] = field(default_factory=dict)
    deleted: Sequence[int] = ()

    def table(self, spark: SparkSession) -> DataFrame:
        """A row per changed key: ``old``, and ``new``, null where it is deleted."""
        rows = [*self.renumbered.items(), *((old, None) for old in self.deleted)]
        return spark.createDataFrame(rows, "old long, new long")

    def deletes(self, column: str) -> Column:
        return F.coalesce(F.col(column).isin(*self.deleted), F.lit(False)) if self.deleted else F.lit(False)

    def applied(self, column: str) -> Column:
        new = F.col(column)
        for old, number in self.renumbered.items():
            new = F.when(F.col(column) == old, F.lit(number).cast("long")).otherwise(new)
        return new


# Columns of the inventory tables that hold a key, and the table whose key it is.
INVENTORY_KEYS = {
    "term": {"canvas_id": "term"},
    "account": {"canvas_id": "account"},
    "course": {"canvas_id": "course", "term_id": "term", "account_id": "account"},
    "course_section": {"canvas_id": "course_section"},
    "enrollment": {"course_id": "course", "course_section_id": "course_section"},
    "canvas_course_usage": {"course_id": "course"},
}


def marked_deletions(tables: dict[str, DataFrame], changes: Mapping[str, KeyChanges | DataFrame]) -> dict[str, DataFrame]:
    """The inventory tables with their keys after the changes (``_new_<column>``) and
    ``gone``: true where a row refers to a deleted key, also through a course that goes
    with its term or account.

    Changes are joined as tables of ``old`` and ``new`` keys (``KeyChanges.table``), one
    row per key, so there may be any number of them.
    """
    out = {}
    for name, keys in INVENTORY_KEYS.items():
        rows, gone, new = tables[name], F.lit(False), []
        for column, parent in keys.items():
            change = changes.get(parent)
            after = F.col(column)
            if change is not None:
                change = change.table(rows.sparkSession) if isinstance(change, KeyChanges) else change
                hit = F.col(f"_hit_{column}")
                rows = rows.join(change.select(F.col("old").alias(column), F.struct("new").alias(f"_hit_{column}")), column, "left")
                gone = gone | (hit.isNotNull() & hit["new"].isNull())
                after = F.when(hit.isNull(), after).otherwise(hit["new"])
            new.append(after.alias(f"_new_{column}"))
        out[name] = rows.select(*tables[name].columns, gone.alias("gone"), *new)
    lost = out["course"].where("gone").select(F.col("canvas_id").alias("course_id"), F.lit(True).alias("_lost")).distinct()
    for name in ("enrollment", "canvas_course_usage"):
        columns = [c for c in out[name].columns if c != "gone"]
        rows = out[name].join(lost, "course_id", "left")
        out[name] = rows.select(*columns, (F.col("gone") | F.coalesce("_lost", F.lit(False))).alias("gone"))
    return out


def changed_tables(marked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables after all changes: rows marked as gone left out, new keys passed on."""
    out = {}
    for name, rows in marked.items():
        new = {c: F.col(f"_new_{c}") for c in INVENTORY_KEYS[name]}
        columns = [c for c in rows.columns if c != "gone" and not c.startswith("_new_")]
        out[name] = rows.where(~F.col("gone")).withColumns(new).select(*columns)
    return out


def course_cascade_report(marked: dict[str, DataFrame]) -> DataFrame:
    """Per course, under its old id: whether it goes, its keys after the changes, and
    how many of its enrollments and usage rows go."""
    report = marked["course"]
    for name, column in (("enrollment", "enrollments_deleted"), ("canvas_course_usage", "usage_deleted")):
        lost = marked[name].where("gone").groupBy(F.col("course_id").alias("canvas_id")).agg(F.count("*").alias(column))
        report = report.join(lost, "canvas_id", "left")
    new = [F.when(~F.col("gone"), F.col(f"_new_{c}")).alias(f"new_{c}") for c in INVENTORY_KEYS["course"]]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("enrollments_deleted", "usage_deleted")]
    return report.select("canvas_id", F.col("gone").alias("deleted"), *new, *counts)


# -------------------------------------------------------------- tool types


@dataclass(frozen=True)
class ToolRequest:
    """Delete a tool type, or give it ``new_id``. ``with_placements`` deletes its
    placements first; without it, a type in use can't be deleted."""

    tool_id: int
    new_id: int | None = None
    with_placements: bool = False


def tool_type_changes(
    tool_type: DataFrame, placements: DataFrame, meetings: DataFrame, requests: Sequence[ToolRequest]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply ``requests`` in order, each wholly or not at all.

    Returns one row per request (what became of it, placements and meetings
    touched) and the changed tables. Only the counts of the tool types named in
    requests reach the driver.
    """
    named = sorted({k for r in requests for k in (r.tool_id, r.new_id) if k is not None})
    per_placement = meetings.groupBy(F.col("lti_placement_id").alias("id")).agg(F.count("*").alias("meetings"))
    used = placements.where(F.col("placement_type_id").isin(*named)).join(per_placement, "id", "left")
    used = used.groupBy("placement_type_id").agg(F.count("*").alias("placements"), F.coalesce(F.sum("meetings"), F.lit(0)).alias("meetings"))
    uses = {r.placement_type_id: (r.placements, r.meetings) for r in used.collect()}
    known = {r.canvas_id for r in tool_type.where(F.col("canvas_id").isin(*named)).select("canvas_id").distinct().collect()}
    now = {k: k for k in known}  # present number -> the number in the given tables
    report, emptied = [], []
    for i, r in enumerate(requests, 1):
        own = now.get(r.tool_id)
        n_placements, n_meetings = (0, 0) if own is None or own in emptied else uses.get(own, (0, 0))
        if own is None:
            report.append((i, r.tool_id, "unknown", 0, 0))
        elif r.new_id is not None:
            if r.new_id in now:
                report.append((i, r.tool_id, "refused", 0, 0))
            else:
                now[r.new_id] = now.pop(r.tool_id)
                report.append((i, r.tool_id, "updated", n_placements, 0))
        elif n_placements and not r.with_placements:
            report.append((i, r.tool_id, "refused", 0, 0))
        else:
            emptied.append(now.pop(r.tool_id))
            report.append((i, r.tool_id, "deleted", n_placements, n_meetings))
    changes = KeyChanges({old: new for new, old in now.items() if new != old}, emptied)
    kept = placements.where(~changes.deletes("placement_type_id"))
    tables = {
        "tool_type": tool_type.where(~changes.deletes("canvas_id")).withColumn("canvas_id", changes.applied("canvas_id")),
        "lti_placement": kept.withColumn("placement_type_id", changes.applied("placement_type_id")),
        "lti_zoom_meeting": meetings.join(kept.select(F.col("id").alias("lti_placement_id")), "lti_placement_id", "left_semi").select(*meetings.columns),
    }
    schema = "request int, tool_id bigint, outcome string, placements bigint, meetings bigint"
    return tool_type.sparkSession.createDataFrame(report, schema), tables
