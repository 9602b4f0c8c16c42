"""Identity directory: feed pages to a flat snapshot, then a soft-delete sync.

The directory sync reads three landed feeds (users, phones, risks), turns
each into typed rows, left-joins them into a 25-column raw snapshot, replaces
the raw table with it, and merges it into the account base table: accounts
that vanished from the feed are tombstoned (disabled and marked deleted,
other values kept) and accounts that return are revived.

Directory-sized tables (accounts, not marks) are joined with plain equi-joins;
Catalyst broadcasts them while they stay under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.timestamps import parse_iso_instant
from lakesync.operators.components import connected_components
from lakesync.operators.merge import merge_soft_delete, migrate_schema, widen_schema
from lakesync.plans.attendance_reports import rates_by_student
from lakesync.plans.enrolment import on_roll
from lakesync.session import work_dir
from lakesync.sources import schemas
from lakesync.sources.feeds import (
    classify_pages,
    distinct_pages,
    feed_items,
    final_pages,
    is_json,
    unwrap_items,
)
from lakesync.sources.field_profile import field_profile
from lakesync.sources.tables import TableStore, read_table

USER_COLUMNS = [
    "user_id",
    "user_principal_name",
    "employee_id",
    "mail",
    "company_name",
    "surname",
    "display_name",
    "job_title",
    "account_enabled",
    "account_type",
    "primary_location",
    "ciphr_primary_id",
    "user_type",
    "arbor_unique_id",
    "mifare_card",
    "on_premise_sam_account_name",
    "last_sign_in_datetime",
    "last_non_interactive_sign_in_datetime",
    "last_successful_sign_in_datetime",
    "on_premise_sync_enabled",
]
RISK_COLUMNS = ["risk_state", "risk_level", "risk_detail", "risk_last_updated_datetime"]
SNAPSHOT_COLUMNS = USER_COLUMNS + ["primary_teams_number"] + RISK_COLUMNS
BASE_COLUMNS = SNAPSHOT_COLUMNS + ["account_deleted"]
SIGN_IN_COLUMNS = [
    "last_sign_in_datetime",
    "last_non_interactive_sign_in_datetime",
    "last_successful_sign_in_datetime",
]

STALE_AS_OF = dt.datetime(2025, 7, 19, tzinfo=dt.timezone.utc)
ROLL_CHECK_DATE = dt.date(2025, 7, 18)


# ---------------------------------------------------------------- feeds to rows


DIRECTORY_FEEDS = ("users", "phones", "risks")


def users_flat(pages: DataFrame, final: DataFrame | None = None) -> DataFrame:
    """One typed, renamed row per account of the users feed."""
    u = feed_items(pages, "users", schemas.USERS_ITEM, final=final)
    ext = "onPremisesExtensionAttributes.extensionAttribute"
    sign = "signInActivity."
    return u.select(
        F.col("id").alias("user_id"),
        F.col("userPrincipalName").alias("user_principal_name"),
        F.col("employeeId").alias("employee_id"),
        F.col("mail"),
        F.col("companyName").alias("company_name"),
        F.col("surname"),
        F.col("displayName").alias("display_name"),
        F.col("jobTitle").alias("job_title"),
        F.col("accountEnabled").alias("account_enabled"),
        F.col("userType").alias("account_type"),
        F.col(f"{ext}8").alias("primary_location"),
        F.col(f"{ext}9").alias("ciphr_primary_id"),
        F.col(f"{ext}10").alias("user_type"),
        F.col(f"{ext}14").alias("arbor_unique_id"),
        F.col(f"{ext}15").alias("mifare_card"),
        F.col("onPremisesSamAccountName").alias("on_premise_sam_account_name"),
        parse_iso_instant(F.col(f"{sign}lastSignInDateTime")).alias("last_sign_in_datetime"),
        parse_iso_instant(F.col(f"{sign}lastNonInteractiveSignInDateTime")).alias(
            "last_non_interactive_sign_in_datetime"
        ),
        parse_iso_instant(F.col(f"{sign}lastSuccessfulSignInDateTime")).alias(
            "last_successful_sign_in_datetime"
        ),
        F.col("onPremisesSyncEnabled").alias("on_premise_sync_enabled"),
    )


def _primaries(numbers: Column) -> Column:
    return F.filter(numbers, lambda e: e["assignmentCategory"] == F.lit("primary"))


def primary_phones(pages: DataFrame, final: DataFrame | None = None) -> DataFrame:
    """The first primary number of each phone item that has one."""
    p = feed_items(pages, "phones", schemas.PHONES_ITEM, final=final)
    first = F.element_at(_primaries(F.col("telephoneNumbers")), 1)
    return p.where(F.size(_primaries(F.col("telephoneNumbers"))) > 0).select(
        F.col("id").alias("user_id"),
        F.col("userPrincipalName").alias("user_principal_name"),
        first["telephoneNumber"].alias("primary_teams_number"),
    )


def risks_flat(pages: DataFrame, final: DataFrame | None = None) -> DataFrame:
    r = feed_items(pages, "risks", schemas.RISKS_ITEM, final=final)
    return r.select(
        F.col("id").alias("user_id"),
        F.col("riskState").alias("risk_state"),
        F.col("riskLevel").alias("risk_level"),
        F.col("riskDetail").alias("risk_detail"),
        parse_iso_instant("riskLastUpdatedDateTime").alias("risk_last_updated_datetime"),
    )


def snapshot(pages: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Users left-joined to their primary phone (id and name) and risk (id).

    The final pages of the three feeds are selected in one pass and shared.
    """
    final = final_pages(pages, DIRECTORY_FEEDS)
    users = users_flat(pages, final) if users is None else users
    phones = primary_phones(pages, final)
    risks = risks_flat(pages, final)
    joined = users.join(phones, ["user_id", "user_principal_name"], "left").join(
        risks, ["user_id"], "left"
    )
    return joined.select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- sync


def replace_snapshot(store: TableStore, fresh: DataFrame, raw_table: str, allow_empty: bool = False) -> DataFrame:
    """Replace the raw snapshot; an empty one, which would tombstone every account, is refused unless allowed."""
    if not allow_empty and fresh.isEmpty():
        raise ValueError("the directory snapshot is empty; refusing to tombstone every account")
    return store.write(raw_table, fresh.select(*SNAPSHOT_COLUMNS))


def merge_accounts(store: TableStore, raw: DataFrame, base_table: str, previous: DataFrame | None = None) -> DataFrame:
    """Merge a stored snapshot into the base table, which the first load creates.

    The base table is the store's latest version of ``base_table``, or
    ``previous`` when the last run's table lives elsewhere.
    """
    live = raw.withColumn("account_deleted", F.lit(False))
    if previous is None and store.exists(base_table):
        previous = store.read(base_table)
    if previous is None:
        return store.write(base_table, live)
    nxt = merge_soft_delete(
        previous.select(*BASE_COLUMNS),
        live,
        "user_id",
        {"account_enabled": F.lit(False), "account_deleted": F.lit(True)},
    )
    return store.write(base_table, nxt)


def sync_directory(
    store: TableStore,
    fresh: DataFrame,
    raw_table: str = "directory_raw",
    base_table: str = "directory_accounts",
    allow_empty: bool = False,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Replace the raw snapshot, then merge it into the base table.

    The raw table is written first and read back, so the merge works from
    stored rows and a second action cannot re-read the feeds.
    """
    return merge_accounts(store, replace_snapshot(store, fresh, raw_table, allow_empty), base_table, previous)


def changes(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """What the sync does to each account, with the columns that changed."""
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in BASE_COLUMNS])
    s = fresh.select(*[F.col(c).alias(f"s_{c}") for c in SNAPSHOT_COLUMNS])
    j = h.join(s, F.col("h_user_id") == F.col("s_user_id"), "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in SNAPSHOT_COLUMNS])
    )
    in_h, in_s = F.col("h_user_id").isNotNull(), F.col("s_user_id").isNotNull()
    deleted = F.coalesce(F.col("h_account_deleted"), F.lit(False))
    change = (
        F.when(~in_h, "new")
        .when(in_s & deleted, "revived")
        .when(in_s & (F.size(differing) > 0), "changed")
        .when(in_s, "unchanged")
        .when(deleted, "still_deleted")
        .otherwise("tombstoned")
    )
    return j.select(
        F.coalesce("h_user_id", "s_user_id").alias("user_id"),
        change.alias("change"),
        F.when(change == "changed", differing)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def identifiers(users: DataFrame) -> DataFrame:
    """(user_id, kind, value) for every non-empty normalised identifier."""
    kinds = [
        ("mail", F.lower(F.trim("mail"))),
        ("employee_id", F.trim("employee_id")),
        ("mifare_card", F.upper(F.trim("mifare_card"))),
        ("arbor_unique_id", F.trim("arbor_unique_id")),
    ]
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds])
    return (
        users.select("user_id", F.inline(pairs))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
    )


# ---------------------------------------------------------------- (spark, folder) jobs


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def directory_users_flat(spark: SparkSession, folder: str) -> DataFrame:
    return users_flat(_pages(spark, folder))


def directory_primary_phones(spark: SparkSession, folder: str) -> DataFrame:
    return primary_phones(_pages(spark, folder))


def directory_risks_flat(spark: SparkSession, folder: str) -> DataFrame:
    return risks_flat(_pages(spark, folder))


def enabled_member_accounts(spark: SparkSession, folder: str) -> DataFrame:
    u = users_flat(_pages(spark, folder))
    return u.where(F.col("account_enabled") & (F.col("account_type") == "Member"))


def directory_snapshot(spark: SparkSession, folder: str, allow_empty: bool = False) -> DataFrame:
    """Build the snapshot and replace the raw table with it (schema included).

    A users feed without items is refused unless ``allow_empty``.
    """
    pages = _pages(spark, folder)
    users = users_flat(pages).persist()
    try:
        if not allow_empty and users.isEmpty():
            raise ValueError("the users feed has no items")
        store = TableStore(spark, work_dir(spark, "directory-snapshot"))
        return store.write("directory_raw", snapshot(pages, users))
    finally:
        users.unpersist()


def directory_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the fresh snapshot into a working copy of the account base table."""
    store = TableStore(spark, work_dir(spark, "directory-sync"))
    previous = read_table(spark, folder, "directory_history").select(*BASE_COLUMNS)
    return sync_directory(store, snapshot(_pages(spark, folder)), previous=previous)


def directory_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes(read_table(spark, folder, "directory_history"), snapshot(_pages(spark, folder)))


def directory_headcount(spark: SparkSession, folder: str) -> DataFrame:
    base = directory_sync(spark, folder)
    deleted = F.coalesce(F.col("account_deleted"), F.lit(False))
    enabled = F.coalesce(F.col("account_enabled"), F.lit(False)) & ~deleted
    return base.groupBy("primary_location", "user_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(enabled, 1)).alias("enabled"),
        F.count(F.when(~enabled & ~deleted, 1)).alias("disabled"),
        F.count(F.when(deleted, 1)).alias("deleted"),
    ).select("primary_location", "user_type", "accounts", "enabled", "disabled", "deleted")


def directory_widen_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite with the snapshot, keeping the existing columns first."""
    existing = read_table(spark, folder, "directory_history")
    store = TableStore(spark, work_dir(spark, "directory-widen"))
    store.write("directory_accounts", existing)
    rows = widen_schema(snapshot(_pages(spark, folder)), store.read("directory_accounts"))
    return store.write("directory_accounts", rows)


def directory_schema_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the sign-in columns and add them back, typed and empty."""
    store = TableStore(spark, work_dir(spark, "directory-migrate"))
    store.write("directory_accounts", read_table(spark, folder, "directory_history"))
    migrated = migrate_schema(
        store.read("directory_accounts"), SIGN_IN_COLUMNS, [(c, "timestamp") for c in SIGN_IN_COLUMNS]
    )
    return store.write("directory_accounts", migrated)


def phone_items_with_primary(spark: SparkSession, folder: str) -> DataFrame:
    p = feed_items(_pages(spark, folder), "phones", schemas.PHONES_ITEM)
    return p.where(F.exists("telephoneNumbers", lambda e: e["assignmentCategory"] == F.lit("primary")))


def phone_feed_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Items (and number elements) breaking the phone feed's non-null fields.

    Pages are read leniently here so that every violation is reported
    instead of the first one failing the job.
    """
    pages = distinct_pages(_pages(spark, folder)).where(
        (F.col("feed") == "phones") & (F.col("http_status") == 200) & is_json(F.col("body"))
    )
    items = unwrap_items(pages, schemas.PHONES_ITEM, keep=["page_id"], strict=False, position="item_no")
    item_level = items.select(
        "page_id",
        "item_no",
        F.lit(None).cast("int").alias("element_no"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("id").isNull(), F.lit("id")),
                    F.when(F.col("userPrincipalName").isNull(), F.lit("userPrincipalName")),
                )
            )
        ).alias("field"),
    )
    elements = items.select("page_id", "item_no", F.posexplode("telephoneNumbers").alias("pos", "e"))
    element_level = elements.select(
        "page_id",
        "item_no",
        (F.col("pos") + 1).cast("int").alias("element_no"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("e").isNull() | F.col("e.telephoneNumber").isNull(), F.lit("telephoneNumber")),
                    F.when(F.col("e").isNull() | F.col("e.assignmentCategory").isNull(), F.lit("assignmentCategory")),
                )
            )
        ).alias("field"),
    )
    return item_level.unionByName(element_level)


def feed_page_health(spark: SparkSession, folder: str) -> DataFrame:
    return classify_pages(_pages(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types of the items of all landed feeds."""
    pages = _pages(spark, folder).distinct()
    return field_profile(pages.unionByName(read_table(spark, folder, "exercise_pages").distinct().select(pages.columns)))


def feed_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    pages = distinct_pages(_pages(spark, folder))
    health = classify_pages(pages).join(pages.select("page_id", "body"), "page_id")
    n_items = F.coalesce(F.json_array_length(F.get_json_object("body", "$.value")), F.lit(0))
    cls = F.col("status_class")
    return health.groupBy("feed").agg(
        F.count_distinct("seed_url").alias("chains"),
        F.count_distinct("seed_url", "page_no").alias("pages"),
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(cls == "throttled", 1)).alias("throttled"),
        F.count(F.when(cls == "non_json", 1)).alias("non_json"),
        F.count(F.when(cls == "failed", 1)).alias("failed"),
        F.sum(F.when((cls == "ok") & F.col("is_last"), n_items).otherwise(0)).cast("bigint").alias("items"),
    )


def sign_in_time_failures(spark: SparkSession, folder: str) -> DataFrame:
    pages = _pages(spark, folder)
    users = feed_items(pages, "users", schemas.USERS_ITEM)
    risks = feed_items(pages, "risks", schemas.RISKS_ITEM)
    names = ["lastSignInDateTime", "lastNonInteractiveSignInDateTime", "lastSuccessfulSignInDateTime"]
    u = users.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"signInActivity.{n}").alias("v")) for n in names]))
    )
    r = risks.select(F.lit("riskLastUpdatedDateTime").alias("field"), F.col("riskLastUpdatedDateTime").alias("v"))
    values = u.unionByName(r).where(F.col("v").isNotNull())
    return values.groupBy("field").agg(
        F.count(F.lit(1)).alias("values"),
        F.count(F.when(parse_iso_instant("v").isNull(), 1)).alias("failures"),
    )


def stale_accounts(
    spark: SparkSession, folder: str, as_of: dt.datetime = STALE_AS_OF, days: int = 90
) -> DataFrame:
    u = users_flat(_pages(spark, folder))
    t = F.col("last_successful_sign_in_datetime")
    at = F.lit(as_of).cast("timestamp")
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    idle = F.floor((F.unix_micros(at) - F.unix_micros(t)) / F.lit(86_400_000_000)).cast("int")
    return u.where(F.col("account_enabled") & (t.isNull() | (t < cutoff))).select(
        "user_id", "user_principal_name", "user_type", "account_type", t.alias("last_successful_sign_in_datetime"),
        idle.alias("idle_days"),
    )


def duplicate_account_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    ids = identifiers(users_flat(_pages(spark, folder))).dropDuplicates(["kind", "value", "user_id"])
    return (
        ids.groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("accounts") >= 2)
    )


def risky_enabled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    s = snapshot(_pages(spark, folder))
    risky = (F.col("risk_level") == "high") | F.col("risk_state").isin("atRisk", "confirmedCompromised")
    return s.where(F.col("account_enabled") & risky).select(
        "user_id", "user_principal_name", "job_title", "primary_location", *RISK_COLUMNS
    )


def account_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked transitively by a shared mail, employee id or card."""
    users = users_flat(_pages(spark, folder))
    ids = identifiers(users).where(F.col("kind") != "arbor_unique_id")
    links = ids.select(F.col("user_id").alias("node"), F.concat_ws("\u0001", "kind", "value").alias("group"))
    comps = connected_components(links, "node", "group")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("size") >= 2)
        .select(F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "size")
    )


def directory_sign_ins_approx(spark: SparkSession, folder: str) -> DataFrame:
    u = users_flat(_pages(spark, folder)).where(F.col("last_sign_in_datetime").isNotNull())
    return u.groupBy(F.to_date("last_sign_in_datetime").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("accounts_est")
    )


def students_without_account(spark: SparkSession, folder: str, as_of: dt.date = ROLL_CHECK_DATE) -> DataFrame:
    roll = on_roll(read_table(spark, folder, "enrolments"), as_of).select(
        "student_unique_id", "application_id"
    ).distinct()
    linked = users_flat(_pages(spark, folder)).where(F.col("arbor_unique_id").isNotNull()).select(
        F.col("arbor_unique_id").alias("student_unique_id")
    )
    return roll.join(linked, "student_unique_id", "left_anti")


def accounts_for_departed_students(
    spark: SparkSession, folder: str, as_of: dt.date = ROLL_CHECK_DATE
) -> DataFrame:
    enrolments = read_table(spark, folder, "enrolments")
    pupils = users_flat(_pages(spark, folder)).where(
        (F.col("user_type") == "Student") & F.col("account_enabled") & F.col("arbor_unique_id").isNotNull()
    )
    roll = on_roll(enrolments, as_of).select(F.col("student_unique_id").alias("arbor_unique_id")).distinct()
    last_end = enrolments.groupBy(F.col("student_unique_id").alias("arbor_unique_id")).agg(
        F.max("end_date").alias("last_end_date")
    )
    return (
        pupils.join(roll, "arbor_unique_id", "left_anti")
        .join(last_end, "arbor_unique_id", "left")
        .select("user_id", "user_principal_name", "arbor_unique_id", "last_end_date")
    )


def student_account_attendance(spark: SparkSession, folder: str) -> DataFrame:
    pupils = users_flat(_pages(spark, folder)).where(
        (F.col("user_type") == "Student") & F.col("arbor_unique_id").isNotNull()
    )
    rates = rates_by_student(read_table(spark, folder, "roll_call_history"))
    j = pupils.join(rates, pupils["arbor_unique_id"] == rates["student_unique_id"], "inner")
    return j.select(
        "user_id", "user_principal_name", "account_enabled", "student_unique_id", "academic_year_name",
        "possible", "present", "rate",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLASS_SQL = """CASE WHEN http_status = 429 THEN 'throttled' WHEN NOT json_valid(body) THEN 'non_json'
       WHEN http_status >= 400 THEN 'failed' ELSE 'ok' END"""

FEED_PAGE_HEALTH_SQL = f"""
WITH c AS (
  SELECT *, {_CLASS_SQL} AS status_class,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object
  FROM feed_pages)
SELECT page_id, feed, seed_url, page_no, attempt, http_status, status_class,
  CASE WHEN status_class IN ('throttled', 'failed') AND is_object
       THEN coalesce(json_extract_string(body, '$.error.code'), 'UNKNOWN') END AS error_code,
  CASE WHEN status_class IN ('throttled', 'failed') AND is_object
       THEN coalesce(json_extract_string(body, '$.error.message'), body) END AS error_message,
  attempt = max(attempt) OVER (PARTITION BY seed_url, page_no) AS is_last
FROM c
"""

FEED_LOAD_AUDIT_SQL = f"""
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1),
c AS (
  SELECT *, {_CLASS_SQL} AS status_class,
         attempt = max(attempt) OVER (PARTITION BY seed_url, page_no) AS is_last
  FROM d)
SELECT feed, count(DISTINCT seed_url)::BIGINT AS chains,
  count(DISTINCT (seed_url, page_no))::BIGINT AS pages, count(*)::BIGINT AS responses,
  count(*) FILTER (WHERE status_class = 'throttled')::BIGINT AS throttled,
  count(*) FILTER (WHERE status_class = 'non_json')::BIGINT AS non_json,
  count(*) FILTER (WHERE status_class = 'failed')::BIGINT AS failed,
  coalesce(sum(CASE WHEN status_class = 'ok' AND is_last
                    THEN coalesce(json_array_length(body, '$.value'), 0) ELSE 0 END), 0)::BIGINT AS items
FROM c GROUP BY feed
"""
