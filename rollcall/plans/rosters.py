"""Turning the hand-kept staff sheets into the rosters the reports list.

The two agencies keep different sheets and clean them differently:

* the unit-based sheet has one name cell; placeholder rows for open positions
  (``OPEN``, ``NEW``, ``N/A``) are dropped, as are rows without a name or
  e-mail;
* the name-based sheet has first and last names, which are joined as stored;
  only rows without an e-mail are dropped, so its placeholder rows stay.

Both read null tokens as nulls first and strip white space from e-mails only
on the roster side: exports are matched exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import (
    MISSING_NAME_PART,
    null_if_token_sql,
    sql_string,
    strip_whitespace,
    strip_whitespace_sql,
)
from rollcall.operators.cleaning import PLACEHOLDER_NAMES, scan_null_tokens


def unit_roster(sheet: DataFrame) -> DataFrame:
    """(unit, job_class, name, email), one row per kept sheet row, repeats included."""
    name = strip_whitespace_sql(null_if_token_sql("name"))
    email = strip_whitespace_sql(null_if_token_sql("e_mail"))
    placeholders = ", ".join(sql_string(p) for p in PLACEHOLDER_NAMES)
    return sheet.selectExpr(
        f"{null_if_token_sql('unit_no')} AS unit",
        f"{null_if_token_sql('job_class')} AS job_class",
        f"{name} AS name",
        f"{email} AS email",
    ).where(f"name IS NOT NULL AND name NOT IN ({placeholders}) AND email IS NOT NULL")


def name_roster(sheet: DataFrame) -> DataFrame:
    """(full_name, email), one row per sheet row with an e-mail, repeats included."""
    missing = sql_string(MISSING_NAME_PART)
    return (
        sheet.selectExpr(
            f"{null_if_token_sql('first_name')} AS first_name",
            f"{null_if_token_sql('last_name')} AS last_name",
            f"{null_if_token_sql('email_address')} AS email_address",
        )
        .where("email_address IS NOT NULL")
        .selectExpr(
            f"concat(coalesce(first_name, {missing}), ' ', coalesce(last_name, {missing})) AS full_name",
            f"{strip_whitespace_sql('email_address')} AS email",
        )
    )


def roster_cleaning_audit(unit_sheet: DataFrame, name_sheet: DataFrame) -> DataFrame:
    """Rows each cleaning rule removed, per agency; the first rule that applies wins.

    Every (agency, outcome) pair appears, with 0 when no row had it.
    """
    u = scan_null_tokens(unit_sheet.select("name", "e_mail"))
    name = strip_whitespace("name")
    u_outcome = (
        F.when(name.isNull(), "null_name")
        .when(name.isin(*PLACEHOLDER_NAMES), "placeholder")
        .when(F.col("e_mail").isNull(), "null_email")
        .otherwise("kept")
    )
    unit_counts = u.agg(
        *[F.count_if(u_outcome == F.lit(o)).alias(o) for o in ("null_name", "placeholder", "null_email", "kept")]
    ).select(
        F.lit("unit").alias("agency"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(o).alias("outcome"), F.col(o).alias("rows"))
                    for o in ("null_name", "placeholder", "null_email", "kept")
                ]
            )
        ).alias("r"),
    )
    n = scan_null_tokens(name_sheet.select("email_address"))
    name_counts = n.agg(
        F.count_if(F.col("email_address").isNull()).alias("null_email"),
        F.count_if(F.col("email_address").isNotNull()).alias("kept"),
    ).select(
        F.lit("name").alias("agency"),
        F.explode(
            F.array(
                F.struct(F.lit("null_email").alias("outcome"), F.col("null_email").alias("rows")),
                F.struct(F.lit("kept").alias("outcome"), F.col("kept").alias("rows")),
            )
        ).alias("r"),
    )
    return unit_counts.unionByName(name_counts).select(
        "agency", F.col("r.outcome").alias("outcome"), F.col("r.rows").cast("bigint").alias("rows")
    )
