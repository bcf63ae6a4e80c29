"""Schedule parameters of the jobs for the eight-week observation period of the sample logs
(2026-03-02 to 2026-04-26, Monday to Sunday). Every job takes these as keyword arguments; the
defaults are the runs a data team would schedule for that period."""

import datetime as dt

# Morning reports run on the day after the last full day.
REPORT_AS_OF = dt.date(2026, 4, 27)
# The nightly report's day and the last full day of the period.
LAST_DAY = dt.date(2026, 4, 26)
FIRST_DAY = dt.date(2026, 3, 2)
# A mid-period day used for the all-users dimension report.
MID_PERIOD_DAY = dt.date(2026, 3, 15)
# Quarter-hour monitoring run time and width of its buckets.
MONITOR_AS_OF = dt.datetime(2026, 4, 26, 12, 7, 0)
BUCKET_MINUTES = 15
# Experiment calendar: the A/A week before the test, and the test week.
AA_WEEK = (dt.date(2026, 3, 2), dt.date(2026, 3, 8))
TEST_WEEK = (dt.date(2026, 3, 9), dt.date(2026, 3, 15))
# Cut used to replay the alert history in two overlapping runs.
ALERT_REPLAY_CUT = dt.datetime(2026, 4, 13, 0, 0, 0)
# Recommendations are learned from the rows before this time and judged by the week after it.
LEARN_UNTIL = dt.datetime(2026, 4, 20, 0, 0, 0)
