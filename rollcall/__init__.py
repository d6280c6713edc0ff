"""rollcall: roster-based staff activity reports on Spark.

From a user directory, exports of records in several modules with their
collaborators, and hand-kept staff rosters, rollcall counts what each person
on a roster created, modified or collaborated on, per module, in a monthly
reporting window and over the whole export, and lays the counts out as one
wide report per agency with totals and a no-activity flag.

Packages: ``functions`` (column expressions), ``sources`` (input tables and
workbooks), ``operators`` (cleaning, joins, counts, report assembly,
diagnostics), ``plans`` (rosters, reports and named jobs), ``sinks`` (period
partitioned report output) and ``streaming`` (incremental counts).
"""

from rollcall.specs import METRICS, NAME_AGENCY, UNIT_AGENCY, AgencySpec, Period

__all__ = ["METRICS", "NAME_AGENCY", "UNIT_AGENCY", "AgencySpec", "Period"]
