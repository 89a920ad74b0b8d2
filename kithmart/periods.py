"""Default dates and date ranges for the built-in queries."""

from datetime import date, datetime

from kithmart.functions.times import DayRange

# The quarter covered by the landed events, and the start of its last month.
REPORTING_DAYS = DayRange.of("2024-07-01", "2024-09-30")
LAST_MONTH = date(2024, 9, 1)
MID_LAST_MONTH = date(2024, 9, 15)
# The days of that month whose posts have a full one-day response window.
FORECAST_DAYS = DayRange.of("2024-09-01", "2024-09-29")

# The two weeks of events still retained in the topics and the object store.
TRANSPORT_DAYS = DayRange.of("2024-10-01", "2024-10-14")
SECOND_TRANSPORT_WEEK = date(2024, 10, 8)

# Midnight cutoffs for the first two of three recurring runs, and the timestamps of three nightly backups.
RUN_END_DATES = (date(2024, 9, 16), date(2024, 9, 17))
BACKUP_TIMES = (
    datetime(2024, 9, 22, 2),
    datetime(2024, 9, 23, 2),
    datetime(2024, 9, 30, 2),
)
# Midnight cutoffs for the first three of four runs of the scheduled and streaming loads.
SCHEDULED_RUN_END_DATES = (date(2024, 9, 16), date(2024, 9, 17), date(2024, 9, 24))
# The dates (at midnight) of the warehouse's last backup and of its loss.
LAST_BACKUP = date(2024, 10, 8)
LOSS = date(2024, 10, 11)
# Rows loaded before ARCHIVED_UNTIL are archived. The first rollup loads messages sent before FIRST_ROLLUP_TIME.
ARCHIVED_UNTIL = datetime(2024, 9, 16, 12)
FIRST_ROLLUP_TIME = datetime(2024, 10, 8, 12)
