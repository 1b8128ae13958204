"""Run parameters shared by the analytical views and reports.

Every view reads a *scope*: silver trades filed on or after ``as_of - lookback_days``
whose ``confidence_score`` is at least ``min_score``.  The reporting date is always
passed in explicitly so that a rerun of an old day gives the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_MIN_SCORE = 50
DEFAULT_ENVIRONMENT = "production"

# The packaged jobs report on a filing history that closes at the end of 2024.
DEFAULT_AS_OF = date(2024, 12, 31)

# Per-environment settings: lookback days, minimum score, incremental mode, sample fraction.
ENVIRONMENTS = {
    "dev": {"lookback_days": 30, "min_score": 40, "incremental": False, "sample_fraction": 0.1},
    "staging": {"lookback_days": 90, "min_score": 45, "incremental": True, "sample_fraction": 0.5},
    "production": {"lookback_days": 365, "min_score": 50, "incremental": True, "sample_fraction": 1.0},
}


@dataclass(frozen=True)
class RunParams:
    as_of: date = DEFAULT_AS_OF
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    min_score: int = DEFAULT_MIN_SCORE
    environment: str = DEFAULT_ENVIRONMENT

    @property
    def cutoff(self) -> date:
        """First filing date inside the lookback window (inclusive)."""
        return self.as_of - timedelta(days=self.lookback_days)

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)

    @classmethod
    def from_text(cls, as_of: date, lookback_days: str | int | None = None,
                  min_score: str | int | None = None,
                  environment: str | None = None) -> "RunParams":
        """Parse parameters given as text (job widgets, CLI flags).

        A lookback that is not a positive whole number falls back to 365 days and a
        minimum score that is negative or not a number falls back to 50.
        """
        lookback = _parse_int(lookback_days)
        if lookback is None or lookback <= 0:
            lookback = DEFAULT_LOOKBACK_DAYS
        score = _parse_int(min_score)
        if score is None or score < 0:
            score = DEFAULT_MIN_SCORE
        return cls(as_of=as_of, lookback_days=lookback, min_score=score,
                   environment=environment or DEFAULT_ENVIRONMENT)

    @classmethod
    def for_environment(cls, environment: str, as_of: date = DEFAULT_AS_OF) -> "RunParams":
        settings = ENVIRONMENTS[environment]
        return cls(as_of=as_of, lookback_days=settings["lookback_days"],
                   min_score=settings["min_score"], environment=environment)


def incremental_enabled(flag: str | None) -> bool:
    """Only the text 'true', in any case, turns incremental mode on."""
    return flag is not None and str(flag).strip().lower() == "true"


def _parse_int(value) -> int | None:
    if value is None:
        return None
    if isinstance(value, int):
        return value
    try:
        return int(str(value).strip())
    except ValueError:
        return None
