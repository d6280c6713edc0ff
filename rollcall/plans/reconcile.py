"""A second look at the unit report, before anyone is held to its flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import in_window, within
from rollcall.functions.text import matching_form
from rollcall.operators.cleaning import active_users
from rollcall.operators.counts import KEY
from rollcall.operators.report import FLAG
from rollcall.operators.versions import current_versions
from rollcall.plans.reports import ReportRun
from rollcall.specs import UNIT_AGENCY, WINDOW_METRICS


def reconciled_staff_activity(run: ReportRun) -> DataFrame:
    """Window activity per person of the unit roster, spelling differences aside.

    Names and e-mails match by ``matching_form``, each record counts once, in its
    current version, and each person once per record they are listed on.  Beside
    the four counts stand ``flagged`` (the report flags all of the person's rows) and
    ``account``: whether an ``active`` account, only an ``inactive`` one or ``none`` has
    the e-mail.
    """
    records, period = run.inputs.records, run.period
    staff = run.unit_roster.select(matching_form("email").alias("email")).where("email != ''").distinct()
    # The columns that decide ties after the e-mail can't change it, so they are not read.
    current = current_versions(records.select(*KEY, "modified", "created", "name", "reported_by", "reported_by_email"))
    dated = current.where(within("created", period.lo, period.hi) | within("modified", period.lo, period.hi)).select(
        *KEY,
        matching_form("reported_by_email").alias("email"),
        *[in_window(c, period.lo, period.hi).cast("long").alias(c) for c in ("created", "modified")],
    )
    accounts = run.inputs.users.select("user_id", "is_active", matching_form("full_name").alias("name"), matching_form("email").alias("email"))
    named = active_users(accounts).select("name", "email").join(staff, "email", "left_semi").distinct()
    listed = run.inputs.collaborators.where("record_id IS NOT NULL").select(*KEY, matching_form("user").alias("name"))
    shared = listed.join(named, "name").select(*KEY, "email").distinct().join(dated.drop("email"), KEY)
    activity = dated.select("email", "created", "modified").unionByName(
        shared.select("email", F.col("created").alias("collab_created"), F.col("modified").alias("collab_modified")), allowMissingColumns=True
    )
    counts = activity.groupBy("email").agg(*[F.sum(m).alias(m) for m in WINDOW_METRICS])
    flags = run.report_rows(UNIT_AGENCY).groupBy(matching_form("email").alias("email")).agg(F.bool_and(FLAG).alias("flagged"))
    known = accounts.groupBy("email").agg(F.max(F.coalesce(F.col("is_active") == 1, F.lit(False))).alias("active"))
    return staff.join(counts, "email", "left").join(flags, "email", "left").join(known, "email", "left").select(
        "email",
        *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in WINDOW_METRICS],
        "flagged",
        F.when(F.col("active"), "active").when(F.col("active").isNotNull(), "inactive").otherwise("none").alias("account"),
    )
