"""Business constants shared by several jobs. The jobs take them as overridable defaults."""

from datetime import datetime, timedelta

# Reference time for the predefined queries. Jobs take the time as an argument so that reruns are reproducible.
AS_OF = datetime(2024, 1, 31)

RECENT_PERIOD = timedelta(days=7)
DAILY_SESSION_CAP = timedelta(minutes=120)
FEATURE_TTL = timedelta(days=90)

LIVE_EXPERIMENT = "als"
LIST_LENGTH = 10
CACHE_TTL = timedelta(seconds=60)
ATTRIBUTION_PERIOD = timedelta(minutes=30)
