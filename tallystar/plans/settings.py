"""Calendar of the reporting period the bundled jobs run for.

The payments period closes on 2026-10-10; the hourly run that closes it
stamps ``2026-10-11 06:00:00`` and reports as of the last day.  Jobs take
these as arguments; these values are only the defaults.
"""

from __future__ import annotations

from datetime import date, datetime

AS_OF = date(2026, 10, 10)              # reporting date of the closing run
RUN_TS = datetime(2026, 10, 11, 6, 0)   # load time stamped by the closing run
RERUN_TS = datetime(2026, 10, 11, 7, 0)  # the next hourly run (catch-up, merges)
WINDOW_DAYS = 7                         # trailing window the daily mart refreshes
PERIOD_START = date(2026, 8, 1)         # first day of payments
FIRST_RUN_CUTOFF = datetime(2026, 10, 10, 0, 0)  # what the earlier hourly run had seen
