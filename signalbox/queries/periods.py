"""Date and time zone parameters that the named queries pass to plans and jobs."""

import datetime as dt

TRIP_ZONE = "+03:00"

SEASON = ("2023-12-01", "2024-03-31")
REFUND_PERIOD = ("2023-12-04", "2024-03-24")

# Data before this date is treated as historical: a previous run's input or model training data.
CUTOFF = dt.date(2024, 3, 1)

# The ``received_on`` start dates of the second and third incremental loads.
LOAD_STARTS = (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
