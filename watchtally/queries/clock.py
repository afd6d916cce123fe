"""Fixed default dates and timestamps that keep query results reproducible."""

from datetime import date, datetime, timezone

TODAY = date(2025, 4, 14)
START_OF_TODAY = datetime(2025, 4, 14, tzinfo=timezone.utc)
NOW = datetime(2025, 4, 15, tzinfo=timezone.utc)
EXPORTED_AT = datetime(2025, 4, 15, 0, 5, tzinfo=timezone.utc)
# Time of the initial aggregation run, used by queries that restate the aggregates.
EARLIER_RUN = datetime(2025, 4, 7, 12, tzinfo=timezone.utc)
# Models are trained on events before this time and evaluated on events after it.
TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)
