"""Default dates for the built-in jobs, which report on March 2025. Each can be overridden by a job argument."""

from datetime import UTC, datetime

RULE_UPGRADE = datetime(2025, 3, 16, tzinfo=UTC)
LAST_WEEK_START = datetime(2025, 3, 24, tzinfo=UTC)
REPORT_DATE = datetime(2025, 3, 31, tzinfo=UTC)
