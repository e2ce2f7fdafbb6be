"""Default cutoff timestamps for queries that split a recording by time. Arguments override them."""

from datetime import UTC, datetime

SUBSCRIBE_AT = datetime(2025, 3, 7, tzinfo=UTC)
RESTART_AT = datetime(2025, 3, 8, tzinfo=UTC)
TRAIN_UNTIL = datetime(2025, 3, 9, tzinfo=UTC)
FORECAST_FROM = datetime(2025, 3, 10, tzinfo=UTC)
HISTORY_FROM = datetime(2025, 3, 9, tzinfo=UTC)
COMPACT_AT = datetime(2025, 3, 10, tzinfo=UTC)
