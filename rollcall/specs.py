"""Configuration values shared by every job: metrics, agencies and the run period.

A run is fully described by three small frozen values:

* ``Period`` -- the run date (``as_of``) and the cut-off day that closes the
  reporting window.  Every date bound and label is derived from it, so a job
  never reads the wall clock unless the caller asks for ``Period.today()``.
* ``AgencySpec`` -- which roster columns lead the report, what they are called
  on screen and how rows are sorted.
* the metric list -- the six activity counts, in report order.

Modules (record types) are not configured here: they come from the
``module_catalog`` table, so adding a module is a data change, not a code change.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The six activity counts, in report order, with the header suffix each one
# carries.  "{P}" is replaced by the report month label, e.g. "Oct-2026".
METRICS: tuple[str, ...] = (
    "created",
    "modified",
    "created_ytd",
    "collab_created",
    "collab_modified",
    "collab_created_ytd",
)
METRIC_SUFFIXES: dict[str, str] = {
    "created": "Created {P}",
    "modified": "Modified {P}",
    "created_ytd": "Created YTD",
    "collab_created": "Collaborated Created {P}",
    "collab_modified": "Collaborated Modified {P}",
    "collab_created_ytd": "Collaborated Created YTD",
}
# Metrics measured inside the reporting window; the zero-activity flag looks
# only at these.
WINDOW_METRICS: tuple[str, ...] = ("created", "modified", "collab_created", "collab_modified")

# Default day of the run month on which the reporting window closes: entries
# for a month are expected by the 10th of the next one.
DEFAULT_CUTOFF_DAY = 10


def metric_column(metric: str, module: int) -> str:
    """Working name of one module's metric column, e.g. ``created_ytd_3``."""
    return f"{metric}_{module}"


@dataclass(frozen=True)
class Period:
    """The reporting period of one run.

    The report month is the calendar month before ``as_of``.  The window runs
    from the first day of that month to ``cutoff_day`` of the run month, both
    inclusive, so days 1..cutoff_day of a month belong to two consecutive
    reports.
    """

    as_of: _dt.date
    cutoff_day: int = DEFAULT_CUTOFF_DAY

    def __post_init__(self) -> None:
        if not 1 <= self.cutoff_day <= 28:
            raise ValueError(f"cutoff_day must lie in 1..28, got {self.cutoff_day}")

    @staticmethod
    def of(as_of: str | _dt.date, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> "Period":
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        return Period(as_of, cutoff_day)

    @staticmethod
    def today(cutoff_day: int = DEFAULT_CUTOFF_DAY) -> "Period":
        return Period(_dt.date.today(), cutoff_day)

    @property
    def month(self) -> _dt.date:
        """First day of the report month."""
        first = self.as_of.replace(day=1)
        return (first - _dt.timedelta(days=1)).replace(day=1)

    @property
    def lo(self) -> _dt.date:
        return self.month

    @property
    def hi(self) -> _dt.date:
        return self.as_of.replace(day=self.cutoff_day)

    @property
    def header_label(self) -> str:
        """Month label used in column headers, e.g. ``Oct-2026``."""
        return self.month.strftime("%b-%Y")

    @property
    def output_label(self) -> str:
        """Month label used for output partitions and file names, e.g. ``2026-10``."""
        return self.month.strftime("%Y-%m")

    def suffix(self, metric: str) -> str:
        return METRIC_SUFFIXES[metric].format(P=self.header_label)

    def previous(self) -> "Period":
        """The run one month earlier, same day of month where possible."""
        month = self.month
        day = min(self.as_of.day, 28)
        return Period(month.replace(day=day), self.cutoff_day)

    def next(self) -> "Period":
        first = self.as_of.replace(day=1)
        nxt = (first + _dt.timedelta(days=32)).replace(day=1)
        return Period(nxt.replace(day=min(self.as_of.day, 28)), self.cutoff_day)


@dataclass(frozen=True)
class AgencySpec:
    """How one agency's report is laid out.

    ``identity`` lists the roster's working column names in report order and
    ``headers`` their display names.  ``flag_position`` is the index among the
    identity columns before which the ``0 Entries`` flag is placed.
    ``sort_keys`` are working names; a key listed in ``numeric_sort`` sorts
    numeric-looking values as numbers ahead of text.
    """

    name: str
    identity: tuple[str, ...]
    headers: tuple[str, ...]
    flag_position: int
    sort_keys: tuple[str, ...]
    numeric_sort: tuple[str, ...] = ()
    name_column: str = "name"
    email_column: str = "email"

    def __post_init__(self) -> None:
        if len(self.identity) != len(self.headers):
            raise ValueError(f"agency {self.name!r}: identity and headers differ in length")
        if not 0 <= self.flag_position <= len(self.identity):
            raise ValueError(f"agency {self.name!r}: flag_position out of range")
        unknown = [k for k in self.sort_keys + self.numeric_sort if k not in self.identity]
        if unknown:
            raise ValueError(f"agency {self.name!r}: unknown sort keys {unknown}")

    def header(self, column: str) -> str:
        return self.headers[self.identity.index(column)]


FLAG_HEADER = "0 Entries"
TOTAL_PREFIX = "Total Entries"

# The unit-based agency lists staff by office; its e-mail header stays
# lower-case "email" while the name-based agency shows "Email".
UNIT_AGENCY = AgencySpec(
    name="unit",
    identity=("unit", "job_class", "name", "email"),
    headers=("Unit #", "Job Class", "Name", "email"),
    flag_position=2,
    sort_keys=("unit", "name", "email", "job_class"),
    numeric_sort=("unit",),
)
NAME_AGENCY = AgencySpec(
    name="name",
    identity=("full_name", "email"),
    headers=("Name", "Email"),
    flag_position=0,
    sort_keys=("full_name", "email"),
    name_column="full_name",
)
AGENCIES: dict[str, AgencySpec] = {a.name: a for a in (UNIT_AGENCY, NAME_AGENCY)}


def agency(name: str) -> AgencySpec:
    try:
        return AGENCIES[name]
    except KeyError:
        raise ValueError(f"unknown agency {name!r}; expected one of {sorted(AGENCIES)}") from None
