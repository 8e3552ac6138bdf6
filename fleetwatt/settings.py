"""Defaults shared by jobs across domains. Every job that uses one also accepts it as an argument."""

from datetime import date

# Business rules never read the system clock, so runs are reproducible. This is the default
# reporting date when the caller does not provide one; the CLI passes today's date.
DEFAULT_AS_OF = date(2024, 4, 1)

# The operator's local time zone. All timestamps are stored as timezone-naive local times.
LOCAL_ZONE = "-05:00"
