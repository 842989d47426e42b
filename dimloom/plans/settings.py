"""Settings of a visit load."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from dimloom.operators.cleanse import CleanseSpec
from dimloom.operators.dimension import MergeSpec
from dimloom.schema import ACCEPTED_STATUSES, EXPECTED_HEADER, VISIT_COLUMNS

UTC = dt.timezone.utc

# The cleansing the example configuration asks for, in the order it runs.
VISIT_CLEANSE = CleanseSpec(
    remove_duplicates=True,
    duplicate_columns=VISIT_COLUMNS,
    trim=("patient_name", "doctor_name", "disease", "hospital_name", "city"),
    lower=("disease",),
    fill={"patient_name": "UNKNOWN"},
    threshold=("treatment_cost", 0),
    threshold_strict=True,
    labels=("treatment_cost", 100000, 50000),
)


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of one load.

    ``report_scope`` is ``"current"`` (reports over open versions, so a
    corrected cost counts once) or ``"all"`` (every version).  ``run_id``,
    ``run_ts`` and ``as_of`` are those of the moment a load starts unless given.
    ``any_column_order`` also takes files that name the columns in another order,
    have the suffix in other case, or arrived again after they were processed.
    """

    pipeline_name: str = "visits_daily_load"
    run_id: str | None = None
    run_ts: dt.datetime | None = None
    as_of: dt.date | None = None
    suffix: str = ".csv"
    header: str = EXPECTED_HEADER
    statuses: tuple[str, ...] = ACCEPTED_STATUSES
    merge: MergeSpec = field(default_factory=MergeSpec)
    cleanse: CleanseSpec = VISIT_CLEANSE
    report_scope: str = "current"
    any_column_order: bool = False

    def started(self) -> "LoadSettings":
        """The same settings with the missing ones of ``run_id``, ``run_ts`` and ``as_of`` taken from the clock."""
        run_ts = self.run_ts or dt.datetime.now(UTC)
        return replace(self, run_id=self.run_id or f"run-{run_ts:%Y%m%dT%H%M%S%f}", run_ts=run_ts, as_of=self.as_of or run_ts.date())

    def for_day(self, day: dt.date) -> "LoadSettings":
        """The same settings for a load that runs at midnight UTC of ``day``."""
        return replace(
            self,
            run_id=f"run-{day:%Y%m%d}",
            run_ts=dt.datetime(day.year, day.month, day.day, tzinfo=UTC),
            as_of=day,
        )


# The load that the jobs over a folder of tables describe: that of 1 July 2024.
TABLES_LOAD = LoadSettings().for_day(dt.date(2024, 7, 1))
