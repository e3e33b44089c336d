"""Default dates for the built-in queries.

The dates are fixed rather than read from the system clock, so queries over an archived extract
are reproducible. The CLI passes today's date instead of ``AS_OF``.
"""

from datetime import date, datetime

# Reporting date. The last complete day is the day before.
AS_OF = date(2026, 2, 1)

# Timestamp of the last daily job run before the reporting date.
PREVIOUS_RUN = datetime(2026, 1, 31, 6)

# Arrival-time cutoffs that split a feed into batches for incremental loading.
BATCH_CUTOFFS = (datetime(2026, 1, 1), datetime(2026, 1, 25))

# First and last hour in which a reading is expected from every asset.
MONITORING_START = datetime(2025, 11, 25)
MONITORING_END = datetime(2026, 1, 31, 23)

# Dates that separate each model's training data from its scoring data.
CHURN_SCORING_DAY = date(2025, 12, 1)
CONVERSION_TRAINING_CUTOFF = date(2025, 6, 1)
CONVERSION_SCORING_START = date(2025, 8, 1)
FLEET_TRAINING_CUTOFF = date(2026, 1, 10)
FORECAST_START = date(2026, 1, 4)
