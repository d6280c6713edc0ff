"""Data-quality diagnostics and small report-shaped derivations.

These explain a report's numbers: whose activity no roster claims, which
collaborator names credit nobody, which names or record copies multiply
credits, and which roster rows share an e-mail.  Each is a few aggregations
over the exports; none brings data to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import in_window, within
from rollcall.functions.text import canonical_email
from rollcall.operators.cleaning import active_users
from rollcall.operators.joins import broadcast_if_bounded
from rollcall.sources.catalog import ModuleSpec, label_of, load_modules
from rollcall.sources.tables import MissingColumnsError
from rollcall.specs import FLAG_HEADER, METRIC_SUFFIXES, METRICS, TOTAL_PREFIX, AgencySpec, Period

RECORD_COLUMNS = (
    "record_id", "module", "name", "reported_by", "reported_by_email",
    "unit", "activity_date", "created", "modified", "description",
)


def input_validation(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per required column: presence, table rows and null rows.

    Each table is scanned once, with every null count computed in the same
    aggregation.
    """
    out = None
    for name, cols in required.items():
        df = tables[name]
        present = [c for c in cols if c in df.columns]
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(cols) if c in present
        ]
        stats = df.agg(*aggs)
        entries = []
        for i, c in enumerate(cols):
            nulls = F.col(f"_null_{i}") if c in present else F.lit(None).cast("bigint")
            entries.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(c in present).alias("present"),
                    nulls.cast("bigint").alias("null_rows"),
                )
            )
        part = stats.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").cast("bigint").alias("table_rows"),
            F.explode(F.array(*entries)).alias("e"),
        ).select(
            "table_name",
            F.col("e.column_name").alias("column_name"),
            F.col("e.present").alias("present"),
            "table_rows",
            F.col("e.null_rows").alias("null_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def raise_if_missing(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> None:
    missing = {n: [c for c in cols if c not in tables[n].columns] for n, cols in required.items()}
    missing = {n: cols for n, cols in missing.items() if cols}
    if missing:
        raise MissingColumnsError(missing)


def unmatched_reporters(records: DataFrame, unit_roster: DataFrame, name_roster: DataFrame, period: Period) -> DataFrame:
    """Reporter e-mails on no roster: (email, records, window_records)."""
    roster_emails = broadcast_if_bounded(
        unit_roster.select("email").unionByName(name_roster.select("email")).distinct()
    )
    has_id = F.col("record_id").isNotNull()
    return (
        records.where(F.col("reported_by_email").isNotNull())
        .select(F.col("reported_by_email").alias("email"), "record_id", "created")
        .join(roster_emails, "email", "left_anti")
        .groupBy("email")
        .agg(
            F.count("record_id").alias("records"),
            F.count_if(has_id & in_window("created", period.lo, period.hi)).alias("window_records"),
        )
    )


def unresolved_collaborators(collaborators: DataFrame, users: DataFrame) -> DataFrame:
    """Collaborator names matching no active account: (user, rows, inactive_match).

    Collaborator rows are counted per name first (map-side combined), so the
    joins see one row per distinct name.
    """
    names = collaborators.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("rows"))
    is_active = active_users(users).select(F.col("full_name").alias("user")).distinct()
    inactive = (
        users.where(F.col("full_name").isNotNull() & ~F.coalesce(F.col("is_active").try_cast("double") == 1, F.lit(False)))
        .select(F.col("full_name").alias("user"))
        .distinct()
        .withColumn("inactive_match", F.lit(True))
    )
    return (
        names.join(is_active, "user", "left_anti")
        .join(inactive, "user", "left")
        .select("user", F.col("rows").cast("bigint"), F.coalesce("inactive_match", F.lit(False)).alias("inactive_match"))
    )


def namesake_fanout(collaborators: DataFrame, users: DataFrame) -> DataFrame:
    """Names held by two or more active accounts: (full_name, accounts, collaborator_rows, credited_rows)."""
    shared = (
        active_users(users).where(F.col("full_name").isNotNull())
        .groupBy("full_name").agg(F.count(F.lit(1)).alias("accounts"))
        .where(F.col("accounts") >= 2)
    )
    rows = (
        collaborators.where(F.col("user").isNotNull())
        .groupBy(F.col("user").alias("full_name"))
        .agg(F.count(F.lit(1)).alias("collaborator_rows"))
    )
    return shared.join(rows, "full_name", "left").select(
        "full_name",
        F.col("accounts").cast("bigint"),
        F.coalesce("collaborator_rows", F.lit(0)).cast("bigint").alias("collaborator_rows"),
        (F.col("accounts") * F.coalesce("collaborator_rows", F.lit(0))).cast("bigint").alias("credited_rows"),
    )


def orphan_collaborations(collaborators: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog module: collaborator rows with an id, and those without a parent record."""
    keys = records.where(F.col("record_id").isNotNull()).select("module", "record_id").distinct()
    per_key = (
        collaborators.where(F.col("record_id").isNotNull())
        .groupBy("module", "record_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flagged = per_key.join(keys.withColumn("_found", F.lit(True)), ["module", "record_id"], "left")
    per_module = flagged.groupBy("module").agg(
        F.sum("n").alias("collaborator_rows"),
        F.sum(F.when(F.col("_found").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"),
    )
    return _per_catalog_module(catalog, per_module, ["collaborator_rows", "orphan_rows"])


def _per_catalog_module(catalog: DataFrame, per_module: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per catalog module with ``metrics`` from ``per_module`` (0 where absent)."""
    modules = load_modules(catalog)
    ids = [m.module for m in modules]
    base = catalog.select("module").where(F.col("module").isin(ids))
    return base.join(per_module, "module", "left").select(
        "module",
        label_of(modules).alias("label"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
    )


def duplicate_record_keys(records: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Keys on two or more record rows: rows, distinct rows (all columns, nulls equal), collaborator rows.

    Rows are compared by a SHA-256 digest computed at the scan, so one pass
    over the records suffices and only keys and digests are shuffled.
    """
    key = ["module", "record_id"]
    whole_row = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in RECORD_COLUMNS])), 256)
    repeated = (
        records.where(F.col("record_id").isNotNull())
        .select(*key, whole_row.alias("_digest"))
        .groupBy(*key, "_digest").agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*key).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )
    collab = (
        collaborators.where(F.col("record_id").isNotNull())
        .join(repeated.select(*key), key, "left_semi")
        .groupBy(*key).agg(F.count(F.lit(1)).alias("collaborator_rows"))
    )
    return (
        repeated.join(collab, key, "left")
        .select(
            *key,
            F.col("rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            F.coalesce("collaborator_rows", F.lit(0)).cast("bigint").alias("collaborator_rows"),
        )
    )


def roster_email_conflicts(roster: DataFrame) -> DataFrame:
    """E-mails on two or more roster rows: (email, rows, units, names); a null unit is one value."""
    return (
        roster.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("unit") + F.max(F.col("unit").isNull().cast("int"))).alias("units"),
            F.count_distinct("name").alias("names"),
        )
        .where(F.col("rows") >= 2)
        .select("email", F.col("rows").cast("bigint"), F.col("units").cast("bigint"), F.col("names").cast("bigint"))
    )


def reporter_email_variants(records: DataFrame, unit_roster: DataFrame, name_roster: DataFrame) -> DataFrame:
    """Reporter e-mails whose canonical form differs: (email, canonical, records, on_roster)."""
    per_email = (
        records.where(F.col("reported_by_email").isNotNull())
        .groupBy(F.col("reported_by_email").alias("email"))
        .agg(F.count("record_id").alias("records"))
        .withColumn("canonical", canonical_email("email"))
        .where(F.col("canonical") != F.col("email"))
    )
    roster_canon = broadcast_if_bounded(
        unit_roster.select(canonical_email("email").alias("canonical"))
        .unionByName(name_roster.select(canonical_email("email").alias("canonical")))
        .distinct()
        .withColumn("on_roster", F.lit(True))
    )
    return per_email.join(roster_canon, "canonical", "left").select(
        "email", "canonical", F.col("records").cast("bigint"), F.coalesce("on_roster", F.lit(False)).alias("on_roster")
    )


def both_rosters_staff(unit_roster: DataFrame, name_roster: DataFrame) -> DataFrame:
    """E-mails on both rosters with their row count on each."""
    u = unit_roster.groupBy("email").agg(F.count(F.lit(1)).cast("bigint").alias("unit_rows"))
    n = name_roster.groupBy("email").agg(F.count(F.lit(1)).cast("bigint").alias("name_rows"))
    return u.join(n, "email", "inner").select("email", "unit_rows", "name_rows")


def module_staff_entries(roster: DataFrame, counts: DataFrame, modules: Sequence[ModuleSpec]) -> DataFrame:
    """Every roster row once per module with that module's zero-filled counts.

    ``counts`` is ``activity_counts`` (unique on module and e-mail).  Null
    roster attributes are written ``'0'``.
    """
    ids = [F.lit(m.module) for m in modules]
    per_module = roster.select(
        F.explode(F.array(*ids)).alias("module"),
        F.coalesce("unit", F.lit("0")).alias("unit"),
        F.coalesce("job_class", F.lit("0")).alias("job_class"),
        F.coalesce("name", F.lit("0")).alias("name"),
        F.coalesce("email", F.lit("0")).alias("email"),
        F.col("email").alias("_key"),
    )
    c = counts.select(F.col("module"), F.col("email").alias("_key"), *METRICS)
    return per_module.join(c, ["module", "_key"], "left").select(
        "module",
        label_of(modules).alias("label"),
        "unit", "job_class", "name", "email",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in METRICS],
    )


def module_activity_summary(contributions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Six metrics summed per catalog module over everyone with activity."""
    per_module = contributions.groupBy("module").agg(*[F.sum(m).alias(m) for m in METRICS])
    return _per_catalog_module(catalog, per_module, METRICS)


def approx_distinct_contributors(
    records: DataFrame, collaborations: DataFrame, catalog: DataFrame, period: Period, rsd: float = 0.01
) -> DataFrame:
    """Per catalog module, an estimate of distinct people on records created in the window.

    ``collaborations`` has a row per (module, email) that collaborated on one.

    HyperLogLog++ sketches are built per task and merged, so no e-mail set
    is ever gathered in one place.  The default relative standard deviation
    of 1% keeps estimates well within a few percent.
    """
    own = records.where(
        F.col("record_id").isNotNull()
        & F.col("reported_by_email").isNotNull()
        & within("created", period.lo, period.hi)
    ).select("module", F.col("reported_by_email").alias("email"))
    per_module = own.unionByName(collaborations.select("module", "email")).groupBy("module").agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("contributors")
    )
    modules = load_modules(catalog)
    ids = [m.module for m in modules]
    return catalog.select("module").where(F.col("module").isin(ids)).join(per_module, "module", "left").select(
        "module", label_of(modules).alias("label"), F.coalesce("contributors", F.lit(0.0)).alias("contributors")
    )


def metric_labels(catalog: DataFrame, period: Period) -> DataFrame:
    """(module, label, metric, column, header, position) for every module metric column.

    Position is 1-based among the module columns, module-major.  The module
    order comes from the size-checked catalog as a literal rank lookup, so no
    step gathers the catalog into a single partition.
    """
    modules = load_modules(catalog)
    pairs = []
    for rank, m in enumerate(modules):
        pairs += [F.lit(m.module), F.lit(rank)]
    rank_of = F.element_at(F.create_map(*pairs), F.col("module")) if pairs else F.lit(None).cast("int")
    suffixes = F.array(
        *[
            F.struct(F.lit(i).alias("j"), F.lit(m).alias("metric"), F.lit(METRIC_SUFFIXES[m].format(P=period.header_label)).alias("suffix"))
            for i, m in enumerate(METRICS)
        ]
    )
    ranked = catalog.where(F.col("module").isNotNull()).select("module", "label", rank_of.alias("rank"))
    return ranked.select("module", "label", "rank", F.explode(suffixes).alias("s")).select(
        "module",
        "label",
        F.col("s.metric").alias("metric"),
        F.concat(F.col("s.metric"), F.lit("_"), F.col("module").cast("string")).alias("column"),
        F.concat(F.col("label"), F.lit(" "), F.col("s.suffix")).alias("header"),
        (F.col("rank") * len(METRICS) + F.col("s.j") + 1).cast("int").alias("position"),
    )


def report_layout(catalog: DataFrame, period: Period, specs: Sequence[AgencySpec]) -> DataFrame:
    """(report, position, column_name) of every column of each agency's report."""
    labels = metric_labels(catalog, period)
    out = None
    for spec in specs:
        ident = list(spec.headers)
        lead = ident[: spec.flag_position] + [FLAG_HEADER] + ident[spec.flag_position :]
        fixed = lead + [f"{TOTAL_PREFIX} {METRIC_SUFFIXES[m].format(P=period.header_label)}" for m in METRICS]
        fixed_rows = catalog.sparkSession.range(1).select(
            F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(h).alias("column_name")) for i, h in enumerate(fixed)])).alias("r")
        ).select(F.col("r.position").alias("position"), F.col("r.column_name").alias("column_name"))
        mod_rows = labels.select(
            (F.col("position") + len(fixed)).cast("int").alias("position"), F.col("header").alias("column_name")
        )
        part = fixed_rows.unionByName(mod_rows).select(F.lit(spec.name).alias("report"), "position", "column_name")
        out = part if out is None else out.unionByName(part)
    return out.select("report", F.col("position").cast("int"), "column_name")


def with_position(rows: DataFrame, spec: AgencySpec) -> DataFrame:
    """Rows in report order with a 1-based ``position``, computed without one big task.

    The rows are range-sorted and checkpointed, so the order is fixed; each
    partition's row count gives its offset (a table with one row per
    partition), and a row's position is its partition's offset plus its
    index inside the partition.
    """
    from rollcall.operators.report import sort_columns

    filled = rows.select(
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) if c in ("unit", "job_class") else F.col(c) for c in rows.columns]
    )
    ordered = (
        filled.orderBy(*sort_columns(spec))
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(
            (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("position"),
            *rows.columns,
        )
    )


def late_entries(records: DataFrame, period: Period) -> DataFrame:
    """Records of the report month entered after the window closed, per module and reporter.

    A record whose ``activity_date`` lies in the report month but whose
    ``created`` date falls after the cut-off misses that month's report.
    Columns: module, email, late_records (non-null ids), max_days_late (days
    from the cut-off to the latest such entry).
    """
    month_end = F.last_day(F.lit(period.month))
    created = F.to_date("created")
    late = records.where(
        F.col("reported_by_email").isNotNull()
        & F.col("record_id").isNotNull()
        & F.col("activity_date").between(F.lit(period.month), month_end)
        & (created > F.lit(period.hi))
    )
    return late.groupBy("module", F.col("reported_by_email").alias("email")).agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max(F.datediff(created, F.lit(period.hi))).cast("int").alias("max_days_late"),
    )


def entry_lag_profile(records: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per catalog module: how many days after the activity records are entered.

    Lag is the created date minus ``activity_date``, over records with an id
    and both dates.  The median and 90th percentile are approximate
    (``percentile_approx``: each task keeps a quantile summary and the
    summaries are merged, with rank error at most 1/``accuracy``); the count
    and maximum are exact.  Modules without such records show null lags.
    """
    lag = F.datediff(F.to_date("created"), F.col("activity_date"))
    rows = records.where(
        F.col("record_id").isNotNull() & F.col("activity_date").isNotNull() & F.col("created").isNotNull()
    ).select("module", lag.alias("lag"))
    per_module = rows.groupBy("module").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", 0.5, accuracy).alias("median_lag_days"),
        F.percentile_approx("lag", 0.9, accuracy).alias("p90_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )
    out = _per_catalog_module(catalog, per_module, ["records", "median_lag_days", "p90_lag_days", "max_lag_days"])
    return out.select(
        "module",
        "label",
        "records",
        *[F.when(F.col("records") > 0, F.col(c)).cast("int").alias(c) for c in ("median_lag_days", "p90_lag_days", "max_lag_days")],
    )
