"""Reports over the inventory, media and placement tables.

Facts are reduced to one row per course before they meet the course table, so
joins are between per-course aggregates and the hot course's events never
cross a join unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.functions.columns import week_start
from coursepulse.operators import checks
from coursepulse.settings import COURSE_STATES


def course_engagement_summary(
    courses: DataFrame, enrollments: DataFrame, usage: DataFrame, starts_per_course: DataFrame, placements: DataFrame
) -> DataFrame:
    students = (
        enrollments.where((F.col("role_type") == "StudentEnrollment") & (F.col("workflow_state") == "active"))
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("students"))
    )
    use = usage.groupBy("course_id").agg(
        F.sum("views").cast("long").alias("views"), F.sum("participations").cast("long").alias("participations")
    )
    placed = placements.groupBy("course_id").agg(F.count(F.lit(1)).alias("placements"))
    base = courses.select(F.col("canvas_id").alias("course_id"))
    out = (
        base.join(students, "course_id", "left")
        .join(use, "course_id", "left")
        .join(starts_per_course, "course_id", "left")
        .join(placed, "course_id", "left")
    )
    return out.select(
        "course_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("students", "views", "participations", "media_starts", "placements")],
    )


def daily_active_courses(usage: DataFrame) -> DataFrame:
    return usage.groupBy("date").agg(
        F.count_distinct(F.when(F.col("views") > 0, F.col("course_id"))).alias("active_courses"),
        F.sum("views").cast("long").alias("views"),
    )


def weekly_course_views_trend(usage: DataFrame) -> DataFrame:
    """Weekly views per course and the change from the week seven days earlier.

    The previous week is found by an equi-join on (course, week - 7 days)
    rather than a window, so a course with many weeks is not sorted in one task.
    """
    weekly = usage.groupBy("course_id", week_start("date").alias("week_start")).agg(
        F.sum("views").cast("long").alias("views")
    )
    prev = weekly.select(
        "course_id", F.date_add("week_start", 7).alias("week_start"), F.col("views").alias("_prev")
    )
    joined = weekly.join(prev, ["course_id", "week_start"], "left")
    return joined.select("course_id", "week_start", "views", (F.col("views") - F.col("_prev")).alias("change"))


def courses_without_usage(courses: DataFrame, usage: DataFrame) -> DataFrame:
    avail = courses.where(F.col("workflow_state") == "available")
    return avail.join(usage.select(F.col("course_id").alias("canvas_id")), "canvas_id", "left_anti").select(
        F.col("canvas_id").alias("course_id"), "name", "account_id"
    )


def enrollment_role_counts(enrollments: DataFrame) -> DataFrame:
    return enrollments.groupBy("course_id", "role_type", "workflow_state").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_distinct("user_id").alias("users")
    )


def sections_missing_sis(sections: DataFrame, enrollments: DataFrame) -> DataFrame:
    missing = sections.where(F.col("sis_id").isNull()).select(F.col("canvas_id").alias("section_id")).distinct()
    pairs = enrollments.select("course_id", F.col("course_section_id").alias("section_id")).distinct()
    return pairs.join(missing, "section_id").select("course_id", "section_id")


def publish_lag_days(courses: DataFrame, publish_dates: DataFrame) -> DataFrame:
    """Whole days from creation to publication, rounded toward zero."""
    joined = courses.join(publish_dates, "canvas_id").where(
        F.col("created_at").isNotNull() & F.col("published_at").isNotNull()
    )
    seconds = F.unix_seconds("published_at") - F.unix_seconds("created_at")
    days = F.when(seconds >= 0, F.floor(seconds / 86400)).otherwise(-F.floor(-seconds / 86400))
    return joined.select(F.col("canvas_id").alias("course_id"), "term_id", days.cast("int").alias("lag_days"))


def media_starts_by_account_term(starts_per_course: DataFrame, courses: DataFrame) -> DataFrame:
    joined = starts_per_course.join(courses.select(F.col("canvas_id").alias("course_id"), "account_id", "term_id"), "course_id")
    return joined.groupBy("account_id", "term_id").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("media_starts").cast("long").alias("starts")
    )


def course_state_changes(courses: DataFrame, prior: DataFrame) -> DataFrame:
    cols = ["workflow_state", "name", "account_id", "term_id"]
    cur = courses.select("canvas_id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_cur"))
    old = prior.select("canvas_id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_old"))
    j = cur.join(old, "canvas_id", "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_cur").isNull(), F.lit("gone"))
        .when(~same, F.lit("changed"))
    )
    return j.select(
        "canvas_id", change.alias("change"), F.col("o_workflow_state").alias("old_state"), F.col("n_workflow_state").alias("new_state")
    ).where(F.col("change").isNotNull())


def course_rules() -> list[checks.Rule]:
    """Column rules of the stored course table."""
    return [
        *[checks.not_null(c) for c in ("canvas_id", "name", "account_id", "term_id", "workflow_state")],
        checks.max_length("sis_id", 256),
        checks.max_length("name", 256),
        checks.max_length("workflow_state", 25),
        checks.allowed("workflow_state", COURSE_STATES),
    ]


def course_column_violations(course: DataFrame) -> DataFrame:
    return checks.column_violations(course, ["canvas_id"], course_rules())


INT32 = (-(2**31), 2**31 - 1)


def _int32(*columns: str) -> list[checks.Rule]:
    """Identifiers stored as 32-bit integers must fit them."""
    return [checks.int_range(c, *INT32) for c in columns]


def table_rules() -> dict[str, list[checks.Rule]]:
    """Column rules of every published inventory table (keys, text lengths and
    32-bit integer columns)."""
    rules = _table_rules()
    for name, cols in {
        "term": ("canvas_id",),
        "account": ("canvas_id",),
        "course": ("canvas_id", "account_id", "term_id"),
        "course_section": ("canvas_id",),
        "enrollment": ("canvas_id", "course_id", "course_section_id"),
        "canvas_course_usage": ("course_id",),
    }.items():
        rules[name] = rules[name] + _int32(*cols)
    return rules


def _table_rules() -> dict[str, list[checks.Rule]]:
    return {
        "term": [checks.not_null("canvas_id"), checks.not_null("name"), checks.max_length("name", 100)],
        "account": [
            checks.not_null("canvas_id"),
            checks.not_null("name"),
            checks.max_length("name", 100),
            checks.max_length("sis_id", 256),
        ],
        "course_section": [checks.not_null("canvas_id"), checks.max_length("sis_id", 256), checks.max_length("name", 200)],
        "course": course_rules(),
        "enrollment": [
            checks.not_null("canvas_id"),
            checks.max_length("workflow_state", 25),
            checks.max_length("role_type", 25),
        ],
        "canvas_course_usage": [checks.not_null("course_id")],
    }

TABLE_KEYS = {
    "term": {"canvas_id": "canvas_id", "name": "name"},
    "account": {"canvas_id": "canvas_id", "name": "name", "sis_id": "sis_id"},
    "course": {"canvas_id": "canvas_id"},
    "course_section": {"canvas_id": "canvas_id"},
    "enrollment": {"canvas_id": "canvas_id"},
}
FOREIGN_KEYS = [
    ("course", "term_id", "term"),
    ("course", "account_id", "account"),
    ("enrollment", "course_id", "course"),
    ("enrollment", "course_section_id", "course_section"),
    ("canvas_course_usage", "course_id", "course"),
]


def built_table_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule break of an inventory snapshot: ``table_name, key_value, rule``."""
    parts = []
    for name, rs in table_rules().items():
        df = tables[name]
        key = "canvas_id" if "canvas_id" in df.columns else "course_id"
        v = checks.column_violations(df, [key], rs)
        parts.append(v.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rule"))
    for name, keys in TABLE_KEYS.items():
        v = checks.unique_violations(tables[name], {k: F.col(c) for k, c in keys.items()})
        parts.append(
            v.select(F.lit(name).alias("table_name"), "key_value", F.concat(F.col("key_name"), F.lit(":unique")).alias("rule"))
        )
    for child, fk, parent in FOREIGN_KEYS:
        o = checks.orphans(tables[child], fk, tables[parent])
        key = "canvas_id" if "canvas_id" in o.columns else fk
        parts.append(
            o.select(F.lit(child).alias("table_name"), F.col(key).cast("string").alias("key_value"), F.lit(f"{fk}:foreign_key").alias("rule"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fk_orphans(child: DataFrame, key: str, checks_: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (child key, parent name) whose reference is missing."""
    parts = [
        checks.orphans(child, fk, parent).select(F.col(key).alias("canvas_id"), F.lit(name).alias("parent"))
        for name, parent, fk in checks_
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def account_unique_violations(accounts: DataFrame, case_insensitive: bool = False) -> DataFrame:
    norm = (lambda c: F.lower(F.col(c))) if case_insensitive else (lambda c: F.col(c))
    return checks.unique_violations(accounts, {"name": norm("name"), "sis_id": norm("sis_id")}, count_col="accounts")


def section_key_duplicates(section_dim: DataFrame) -> DataFrame:
    agg = section_dim.groupBy("canvas_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("sis_source_id").alias("values")
    )
    return agg.where(F.col("copies") >= 2)


def media_link_orphans(links: DataFrame, media: DataFrame) -> DataFrame:
    return checks.orphans(links, "media_id", media, pk="id").select("media_id", "course_id", "in_context")


def conform_course_snapshot(snapshot: DataFrame) -> DataFrame:
    return checks.conform(snapshot, schemas.COURSE)


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage with its row count, as one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def term_course_counts(courses: DataFrame, records: DataFrame) -> DataFrame:
    """Per term and state: retained courses, and their listed students.

    Students are the listing's ``total_students`` of the record each course was
    retained from (its last record with students).
    """
    last = records.where(F.col("total_students") != 0).groupBy("canvas_id").agg(
        F.max_by("total_students", F.struct("key_seq", "page_no", "pos")).alias("students")
    )
    joined = courses.join(last, "canvas_id", "left")
    return joined.groupBy("term_id", "workflow_state").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("students").cast("long").alias("students")
    )


def hourly_loaded_split_hours(hourly: DataFrame) -> DataFrame:
    """Hours and courses loaded in more than one row: late events that arrived
    after an earlier run had already loaded their hour add a second row."""
    agg = hourly.groupBy("event_hour_utc", "course_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("event_count").cast("long").alias("event_count"),
        F.max("event_time_utc_latest").alias("event_time_utc_latest"),
    )
    return agg.where(F.col("rows") > 1)


def daily_course_activity(usage: DataFrame, starts: DataFrame) -> DataFrame:
    """Per course and day: LMS views and participations next to media starts.

    Both sides are reduced to one row per (course, day) before the full outer
    join, so the hot course's events never reach the join; a day present on
    one side only gets zeros on the other.
    """
    lms = usage.groupBy("course_id", "date").agg(
        F.sum("views").cast("long").alias("views"), F.sum("participations").cast("long").alias("participations")
    )
    media = starts.groupBy("course_id", F.to_date("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("media_starts")
    )
    joined = lms.join(media, ["course_id", "date"], "full")
    return joined.select(
        "course_id",
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("views", "participations", "media_starts")],
    )


def tool_adoption(courses: DataFrame, usage: DataFrame, starts: DataFrame, met: DataFrame, surveyed: DataFrame) -> DataFrame:
    """Per account, term and tool, how many available ``courses`` use it: the LMS (any
    views in ``usage``), hosted media (any of ``starts``) or meetings (``met``). Of
    meetings only ``surveyed`` courses are known, so only these count there."""
    marked = courses.where("workflow_state = 'available'").select("canvas_id", "account_id", "term_id")
    sets = {"lms": usage.where("views > 0"), "media": starts, "meetings": met, "surveyed": surveyed}
    for name, rows in sets.items():
        ids = rows.select(F.col("course_id").alias("canvas_id")).distinct().withColumn(name, F.lit(True))
        marked = marked.join(ids, "canvas_id", "left")
    tools = [
        F.struct(F.lit(tool).alias("tool"), F.coalesce(tool, F.lit(False)).alias("used"), known.alias("known"))
        for tool, known in (("lms", F.lit(True)), ("media", F.lit(True)), ("meetings", F.coalesce("surveyed", F.lit(False))))
    ]
    each = marked.select("account_id", "term_id", F.inline(F.array(*tools))).where("known")
    counts = each.groupBy("account_id", "term_id", "tool").agg(F.count("*").alias("courses"), F.count_if("used").alias("using_courses"))
    return counts.withColumn("share", F.col("using_courses") / F.col("courses"))
