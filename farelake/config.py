"""Run parameters shared by the models, the gates and the audits."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunConfig:
    """Thresholds and the project range.

    ``start_month`` is inclusive and ``end_month`` exclusive; both are the
    first day of a month.
    """

    max_trip_distance_miles: float = 100.0
    max_trip_duration_min: int = 180
    start_month: dt.date = dt.date(2025, 1, 1)
    end_month: dt.date = dt.date(2025, 4, 1)
    max_rejected_pct: float = 10.0

    def months(self) -> list[dt.date]:
        """First days of every month in ``[start_month, end_month)``."""
        out = []
        y, m = self.start_month.year, self.start_month.month
        while dt.date(y, m, 1) < self.end_month:
            out.append(dt.date(y, m, 1))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


DEFAULT_CONFIG = RunConfig()


def month_file_name(month: dt.date) -> str:
    """Name under which the publisher ships a month's trip file."""
    return f"yellow_tripdata_{month:%Y-%m}.parquet"
