"""Late-event detection based only on each event's event time and ingestion time.

The jobs avoid watermarks because files often arrive out of order and a watermark would silently drop late data.
Instead, they merge each batch into the stored results, reading only as far back as the batch requires.
"""

from dataclasses import dataclass
from datetime import timedelta

from shelfrank.functions.times import interval


@dataclass(frozen=True)
class LatenessPolicy:
    """Accepts events received at most ``early`` before or ``late`` after their event time."""

    early: timedelta = timedelta(hours=1)
    late: timedelta = timedelta(hours=48)

    @property
    def condition(self) -> str:
        """SQL predicate matching raw events within the bounds. Never evaluates to null."""
        bounds = f"event_time - {interval(self.early)} AND event_time + {interval(self.late)}"
        return f"(event_time IS NOT NULL AND received_at BETWEEN {bounds})"
