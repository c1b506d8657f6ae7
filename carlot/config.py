"""Run parameters and warehouse-wide settings."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Project-wide knobs, with the defaults the warehouse was designed for."""

    # Incremental models re-read rows modified up to this many minutes before
    # the target's high-water mark, to catch rows committed slightly late.
    lookback_minutes: int = 5
    # Absolute difference allowed by money reconciliations.
    tolerance: Decimal = Decimal("0.01")
    # Accepted range of discount rates.
    discount_min: float = -1.0
    discount_max: float = 1.0
    # Accepted range of revenue shares (a little slack above 1 for rounding).
    share_min: float = 0.0
    share_max: float = 1.0001


@dataclass(frozen=True)
class RunContext:
    """Identity of one warehouse run: what every row written by it is stamped with."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc)
    )
    today: dt.date | None = None
    settings: Settings = field(default_factory=Settings)

    def run_date(self) -> dt.date:
        return self.today if self.today is not None else self.started_at.date()
