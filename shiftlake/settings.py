"""Business rule defaults. Every function that uses one also accepts it as an argument."""

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta

# Default reference date. Queries never read the system clock, so reruns are deterministic.
DEFAULT_AS_OF = date(2026, 2, 2)

# Inclusive range of the date dimension in a new warehouse.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# Accepted separators between the date and time of a punch. The ISO "T" is not accepted.
TIME_SEPARATORS = " t"

# A punch is late, early or overtime only when it deviates from its schedule by more than this.
GRACE = timedelta(minutes=5)

# Leaving fewer than this many days after the latest hire date counts as early attrition.
EARLY_ATTRITION_DAYS = 180


@dataclass(frozen=True)
class Policy:
    """Business rules persisted with a warehouse and applied by all of its jobs and reports.

    With ``restore_leading_zeros``, an unmatched numeric badge id resolves to the employee id that
    it equals when zero-padded, provided there is exactly one such id.
    """

    time_separators: str = TIME_SEPARATORS
    grace: timedelta = GRACE
    early_attrition_days: int = EARLY_ATTRITION_DAYS
    calendar_start: date = CALENDAR_START
    calendar_end: date = CALENDAR_END
    restore_leading_zeros: bool = False

    def to_json(self) -> str:
        return json.dumps(
            asdict(self) | {"grace": self.grace.total_seconds()}, default=str
        )

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        payload = json.loads(text)
        dates = {
            name: date.fromisoformat(payload[name])
            for name in ("calendar_start", "calendar_end")
        }
        return cls(**payload | dates | {"grace": timedelta(seconds=payload["grace"])})


DEFAULT_POLICY = Policy()
