"""Default business settings.

Jobs never read the system clock. The current time is always an argument, so runs are reproducible.
"""

from datetime import date, datetime

AS_OF = datetime(2024, 12, 2, 12, 0, 0)
TODAY = AS_OF.date()
YEAR = AS_OF.year

# Workers whose annual attendance rate is below this percentage are dismissed.
ATTENDANCE_THRESHOLD = 75

# Models train on data before these cutoff dates and predict from the cutoff onward.
TRAIN_BEFORE = date(2024, 9, 2)
FORECAST_FROM = date(2024, 10, 7)
