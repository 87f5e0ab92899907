"""Defaults shared by the daily-profile jobs."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

MINUTES_PER_DAY = 1440

# Business hours of the daily features: a slot is a business slot when it starts
# between these hours, both ends included (so 09:00 and 17:00 are both business).
BUSINESS_START_HOUR = 9
BUSINESS_END_HOUR = 17

# Size of the symbolic (SAX) alphabet; the top level marks a peak.
ALPHABET_SIZE = 7

# Letters for symbolic levels: level k is the (k+1)-th letter, lower case first.
SAX_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sax_breakpoints(alphabet_size: int = ALPHABET_SIZE) -> list[float]:
    """Standard normal quantiles at k / a for k = 1 .. a-1.

    A z-normalised value falls in level ``number of breakpoints <= z``.
    """
    if not 2 <= alphabet_size <= len(SAX_LETTERS):
        raise ValueError(f"alphabet size must be in 2..{len(SAX_LETTERS)}")
    dist = NormalDist()
    return [dist.inv_cdf(k / alphabet_size) for k in range(1, alphabet_size)]


@dataclass(frozen=True)
class DailyParams:
    """Parameters of the daily load-profile job for one source."""

    step_minutes: int = 30
    business_start: int = BUSINESS_START_HOUR
    business_end: int = BUSINESS_END_HOUR
    alphabet_size: int = ALPHABET_SIZE
    # Multiply the shortest gap between peaks by the slot length a second time,
    # reproducing the historical (mis-scaled) number instead of true hours.
    legacy_gap_scale: bool = False

    def __post_init__(self):
        if self.step_minutes <= 0 or MINUTES_PER_DAY % self.step_minutes:
            raise ValueError("step_minutes must divide 1440")

    @property
    def slots(self) -> int:
        return MINUTES_PER_DAY // self.step_minutes

    @property
    def hours_per_slot(self) -> float:
        return 24.0 / self.slots

    @property
    def business_slots(self) -> tuple[int, int]:
        """First and last slot index (inclusive) that start within business hours."""
        lo = -(-self.business_start * 60 // self.step_minutes)
        hi = self.business_end * 60 // self.step_minutes
        return lo, min(hi, self.slots - 1)
