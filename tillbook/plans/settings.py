"""Date parameters for the named queries. Jobs and operators take them as arguments."""

from datetime import date

from tillbook.functions.dates import Period

# The reporting period. It ends at 00:00 on its end date.
REPORTING_PERIOD = Period.of("2010-12-01", "2011-02-28")

# The first and last date for which shops are expected to deliver a daily file.
FIRST_LANDING_DATE = date(2010, 12, 1)
LAST_LANDING_DATE = date(2011, 2, 27)

# The dates of the single-day load and of the delivery that refreshes the mart.
LOAD_DATE = date(2010, 12, 1)
DELIVERY_DATE = date(2011, 1, 25)

# Models are trained on data before these dates and evaluated on the data that follows.
MODEL_CUTOFF = date(2011, 1, 31)
FORECAST_START = date(2011, 2, 14)

# Customers with no transactions since this date have their IDs erased.
RETENTION_CUTOFF = date(2011, 1, 31)

# Timestamp formats used by some tills. Month-first takes precedence if both match equally well.
DATE_FORMATS = ("M/d/yyyy H:mm", "d/M/yyyy H:mm")
