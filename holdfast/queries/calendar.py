"""Default dates for the built-in queries."""

from datetime import date, timedelta

from holdfast.operators.horizon import HORIZON_DAYS

ARCHIVE_START = date(2024, 1, 1)
LAST_QUARTER_START = date(2024, 4, 1)

# Exclusive end date of the archive, and therefore the forecast cutoff.
ARCHIVE_END = date(2024, 7, 1)

# The latest cutoff whose prediction horizon is fully covered by the archive.
LAST_OBSERVED_CUTOFF = ARCHIVE_END - timedelta(HORIZON_DAYS)
