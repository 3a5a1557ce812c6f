"""Run settings shared by the batch jobs and the streaming scorer."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

# The clock injected into alert and metrics rows when a run must be repeatable.
DEFAULT_CLOCK = datetime(2026, 3, 6, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Settings:
    """Window, watermark, model and wire parameters.

    Sizes are in seconds.  ``scoring_window`` / ``scoring_slide`` drive the
    scorer's sliding sender windows; ``training_window`` the tumbling windows
    the model is trained on.  ``clock`` pins every processing-time stamp of a
    batch run to one value.
    """

    scoring_window: int = 60
    scoring_slide: int = 30
    training_window: int = 60
    watermark_seconds: int = 10
    model_name: str = "baseline"
    schema_id: int = 1
    clock: datetime = DEFAULT_CLOCK
    # Upper bound on the rows of a frozen-model table that may be read into
    # the driver to build scoring expressions (k rows per model).
    max_model_rows: int = 10_000
    # Most rows of the training extract that may show each data-quality issue
    # (names as in the extract's validation report); training stops beyond it.
    issue_limits: dict[str, int] = field(default_factory=dict, hash=False)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def clock_micros(self) -> int:
        clock = self.clock
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=timezone.utc)
        delta = clock - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


DEFAULTS = Settings()
