"""Default parameters of the analysed period and the preparation bounds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """The analysed day range and the strict trim bounds used when preparing files.

    ``start`` and ``end`` are inclusive calendar days. ``trim_after`` and
    ``trim_before`` are exclusive timestamps (midnight of those days) applied to raw
    rows before the time of day is dropped.
    """

    start: dt.date = dt.date(2012, 1, 1)
    end: dt.date = dt.date(2014, 2, 27)
    trim_after: dt.date = dt.date(2011, 12, 31)
    trim_before: dt.date = dt.date(2014, 2, 28)

    @property
    def n_days(self) -> int:
        """Number of calendar days in ``start..end``; 0 when the range is reversed."""
        return max(0, (self.end - self.start).days + 1)


DEFAULT_PERIOD = Period()

# Weather measures in table order.
WEATHER_MEASURES = (
    "cloud_cover",
    "sunshine",
    "global_radiation",
    "max_temp",
    "mean_temp",
    "min_temp",
    "precipitation",
    "pressure",
    "snow_depth",
)

# Calendar attribute columns in table order (after ``date``).
CALENDAR_COLUMNS = ("dow", "day", "month", "year", "doy", "is_weekend", "is_holiday")

# Longest household id the energy table accepts.
MAX_ID_LENGTH = 50

# The day whose cloud cover the load step repairs from its neighbours.
CLOUD_COVER_REPAIR_DAY = dt.date(2012, 3, 2)
