"""Definition of the target label that the models predict."""

from collections.abc import Sequence
from dataclasses import dataclass

# Defaults: the log's unscheduled interruption kinds, the sensor's subsystem and the prediction horizon.
UNSCHEDULED_KINDS = ("Delay", "AircraftOnGround", "Safety")
WATCHED_SUBSYSTEM = "3453"
HORIZON_DAYS = 7


@dataclass(frozen=True)
class LabelRule:
    """Criteria for labelling an aircraft-day as positive.

    The label is 1 if an interruption of one of ``kinds``, caused by ``subsystem``, starts on that
    day or at most ``horizon_days`` later.
    """

    subsystem: str = WATCHED_SUBSYSTEM
    kinds: Sequence[str] = UNSCHEDULED_KINDS
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self) -> None:
        if not isinstance(self.subsystem, str):
            raise ValueError("subsystem must be text, since codes are compared exactly")
        if isinstance(self.kinds, str) or not self.kinds:
            raise ValueError("kinds must be a list of at least one kind")
        if self.horizon_days < 0:
            raise ValueError("horizon_days must not be negative")
