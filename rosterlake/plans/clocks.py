"""Default run timestamps for the entry points. Only live streams read the system clock, so runs are reproducible."""

from datetime import datetime

# As-of timestamp for reporting on the input tables.
AS_OF = datetime(2025, 7, 1)

# Publish timestamp of the previous build.
PREVIOUS_BUILD = datetime(2025, 6, 1)

# Run timestamps that the multi-run jobs replay from the landing table.
PERIODIC_RUNS = (
    datetime(2025, 4, 1),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 16),
    AS_OF,
)
RELEASES = (datetime(2025, 5, 1), datetime(2025, 6, 1), AS_OF)
DAILY_RUNS = (
    datetime(2025, 6, 29),
    datetime(2025, 6, 30),
    datetime(2025, 6, 30, 15),
    AS_OF,
)
LIVE_REFRESHES = (*RELEASES, datetime(2025, 7, 2))
