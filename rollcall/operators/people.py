"""People across names and e-mails: who may be the same person, who was meant, who works together."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import matching_form
from rollcall.operators.cleaning import active_users
from rollcall.operators.components import connected_components
from rollcall.operators.counts import KEY

# The functions of this module run in Python workers; they are shipped by
# value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FARTHEST_NAME = 2
# Longer names are compared by their parts.
SHORT_NAME = 40


def person_identities(listings: DataFrame) -> DataFrame:
    """Groups of e-mails that any chain of shared names connects.

    ``listings`` has a ``name`` and an ``email`` per row; both are compared by
    ``matching_form``.  Rows without an e-mail are ignored; one without a name only
    makes its e-mail known.  One row per e-mail: email, ``person`` (the group's
    least e-mail), ``emails`` and ``names`` (how many different ones the group has).

    A name links each of its e-mails to its least one, so a name with very many
    e-mails adds one link for each.
    """
    rows = listings.select(matching_form("email").alias("email"), F.nullif(matching_form("name"), F.lit("")).alias("name")).where("email != ''").distinct()
    named = rows.where("name IS NOT NULL")
    links = named.join(named.groupBy("name").agg(F.min("email").alias("b")), "name").select(F.col("email").alias("a"), "b")
    person = connected_components(links).select(F.col("id").alias("email"), F.col("component").alias("person"))
    known = rows.join(person, "email", "left").select("email", F.coalesce("person", "email").alias("person"), "name").checkpoint()
    emails = known.select("person", "email").distinct()
    sizes = emails.groupBy("person").agg(F.count("*").alias("emails"))
    names = known.where("name IS NOT NULL").select("person", "name").distinct().groupBy("person").agg(F.count("*").alias("names"))
    return emails.join(sizes, "person").join(names, "person", "left").select("email", "person", "emails", F.coalesce("names", F.lit(0)).cast("bigint").alias("names"))


def _near_long_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known) of all pairs that may be at most ``FARTHEST_NAME`` edits apart.

    A known name is cut into one part more than there may be edits, so one part
    is unchanged in any name that near.  Joining on a part's text, number and the
    known name's length finds all such pairs, without comparing all names.  Edits
    before the part shift it by ``shift``; the rest of the difference in length
    must come from the edits behind it.
    """
    parts = FARTHEST_NAME + 1
    edits = range(-FARTHEST_NAME, parts)
    places = [(longer, part, shift) for longer in edits for part in range(parts) for shift in edits if abs(shift) + abs(longer - shift) <= FARTHEST_NAME]
    start, end = f"part * size div {parts}", f"(part + 1) * size div {parts}"
    pieces = known.select("known", F.length("known").alias("size"), F.explode(F.array(*[F.lit(part) for part in range(parts)])).alias("part"))
    pieces = pieces.selectExpr("known", "size", "part", f"substring(known, int({start}) + 1, int({end} - {start})) AS piece")
    listed = ", ".join(f"({longer}, {part}, {shift})" for longer, part, shift in places)
    sought = names.selectExpr("name", f"inline(transform(array({listed}), p -> struct(length(name) - p.col1 AS size, p.col2 AS part, p.col3 AS shift)))")
    sought = sought.where(f"size >= 0 AND {start} + shift >= 0 AND {end} + shift <= length(name)")
    sought = sought.selectExpr("name", "size", "part", f"substring(name, int({start}) + shift + 1, int({end} - {start})) AS piece")
    return sought.join(pieces, ["size", "part", "piece"]).select("name", "known")


def _shortened(names: DataFrame, column: str) -> DataFrame:
    """Each name with a hash of every form that lacks at most ``FARTHEST_NAME`` of its characters."""
    powers = np.full(SHORT_NAME + FARTHEST_NAME, 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column(0)).to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.column(0).filter(pa.array(sizes == size))
                codes = np.frombuffer("".join(own.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
                for count in range(min(FARTHEST_NAME, size) + 1):
                    for left_out in combinations(range(size), count):
                        form = np.delete(codes, left_out, axis=1) @ powers[: size - count]
                        yield pa.RecordBatch.from_arrays([own, pa.array(form.view(np.int64))], [column, "form"])

    # Few bytes of names become very many rows, so they are spread before that, and never broadcast.
    spread = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(work, f"{column} string, form long").hint("merge")


def _near_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known, distance) of all pairs at most ``FARTHEST_NAME`` edits apart.

    Names that near are equal after at most as many characters are left out of each.
    Joining on what is left finds all such pairs and hardly any other, however many
    people share a first name.  As long names have very many such forms,
    ``_near_long_names`` finds those of more than ``SHORT_NAME`` characters.
    """
    short = _shortened(names.where(f"length(name) <= {SHORT_NAME + FARTHEST_NAME}"), "name")
    pairs = short.join(_shortened(known.where(f"length(known) <= {SHORT_NAME}"), "known"), "form").select("name", "known")
    long = _near_long_names(names.where(f"length(name) > {SHORT_NAME - FARTHEST_NAME}"), known.where(f"length(known) > {SHORT_NAME}"))
    near = pairs.union(long).withColumn("distance", F.levenshtein("name", "known", FARTHEST_NAME))
    return near.where("distance >= 0").distinct()


def name_suggestions(unresolved: DataFrame, users: DataFrame) -> DataFrame:
    """The active accounts with the nearest names to each unresolved collaborator name.

    ``unresolved`` has ``user`` and ``rows``.  Names are compared by
    ``matching_form``; all accounts at the least distance are suggested, if it is at
    most ``FARTHEST_NAME``.
    """
    wanted = unresolved.select("user", "rows", matching_form("user").alias("name")).where("name != ''")
    accounts = active_users(users).select("user_id", "full_name", "email", matching_form("full_name").alias("known")).where("known != ''")
    near = _near_names(wanted.select("name").distinct(), accounts.select("known").distinct())
    best = near.withColumn("place", F.rank().over(Window.partitionBy("name").orderBy("distance"))).where("place = 1")
    return wanted.join(best, "name").join(accounts, "known").select("user", "rows", "user_id", "full_name", "email", "distance")


def collaboration_network(activity: DataFrame, unit_roster: DataFrame, name_roster: DataFrame) -> DataFrame:
    """Pairs of staff who take part in the same records, in any role.

    ``activity`` has module, record_id and email.  Columns: ``email_a`` before
    ``email_b``, ``records`` and ``modules`` they share, and ``cross_agency`` if no
    roster lists both.
    """
    listed = unit_roster.selectExpr("email", "true AS unit", "false AS other").unionByName(name_roster.selectExpr("email", "false AS unit", "true AS other"))
    staff = listed.where("email != ''").groupBy("email").agg(F.max("unit").alias("unit"), F.max("other").alias("other"))
    taking_part = activity.where("record_id IS NOT NULL").select(*KEY, "email").distinct().join(staff, "email")
    a, b = (taking_part.select(*KEY, *[F.col(c).alias(f"{c}_{side}") for c in ("email", "unit", "other")]) for side in "ab")
    together = F.expr("(unit_a AND unit_b) OR (other_a AND other_b)").alias("together")
    pairs = a.join(b, KEY).where("email_a < email_b").groupBy("email_a", "email_b", together, "module").agg(F.count("*").alias("records"))
    return pairs.groupBy("email_a", "email_b", (~F.col("together")).alias("cross_agency")).agg(
        F.sum("records").alias("records"), F.count("*").alias("modules")
    ).select("email_a", "email_b", "records", "modules", "cross_agency")
