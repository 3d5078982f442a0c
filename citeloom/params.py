"""Parameters of the selection stage."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from citeloom.errors import InputError

# Default score weights for the five selection metrics.
DEFAULT_WEIGHTS = {
    "pages_minus_refs": 0.3,
    "references_count": 0.25,
    "recency_delay_years": 0.2,
    "cites_per_day": 0.15,
    "mean_author_hindex": 0.1,
}
METRICS = tuple(DEFAULT_WEIGHTS)


@dataclass(frozen=True)
class SelectionParams:
    """Configuration for metadata lookups, scoring and shortlisting.

    Attributes:
        weights: Weight of each metric in the score.
        low_quantile: Lower quantile at which each metric is clipped, computed per run.
        high_quantile: Upper quantile at which each metric is clipped, computed per run.
        as_of: Reference date for citations per day. Using a fixed date instead of the current date
            keeps rankings reproducible.
        shortlist_size: Number of papers to shortlist per run.
        batch_size: Maximum number of ids per call to the metadata service.
        attempt_limit: Maximum number of attempts per request when the service is unavailable.
        retry_wait: Delay between attempts, in seconds.
        timeout: Request timeout, in seconds.
    """

    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    low_quantile: float = 0.05
    high_quantile: float = 0.95
    as_of: date = date(2027, 1, 1)
    shortlist_size: int = 20
    batch_size: int = 100
    attempt_limit: int = 3
    retry_wait: float = 3.5
    timeout: float = 30.0

    def __post_init__(self) -> None:
        if set(self.weights) != set(METRICS):
            raise InputError(
                f"Weights must name exactly these metrics: {', '.join(METRICS)}."
            )
        if not 0 <= self.low_quantile <= self.high_quantile <= 1:
            raise InputError("Quantiles must lie between 0 and 1, the low one first.")
        if min(self.shortlist_size, self.batch_size) < 1:
            raise InputError("Shortlist size and batch size must be positive.")
        if self.retry_wait < 0 or self.timeout <= 0:
            raise InputError(
                "The retry wait must not be negative, and the timeout must be positive."
            )

    @classmethod
    def from_json(cls, text: str) -> "SelectionParams":
        """Parse parameters from JSON. Missing keys use their defaults and unknown keys are ignored.

        The keys are ``weights``, ``q05``, ``q95``, ``as_of`` and ``shortlist_size``, and for the metadata service
        ``batch_size``, ``max_retries``, ``retry_sleep_seconds`` and ``timeout_seconds``. The four service keys
        may also be nested in a separate section.
        """
        config, defaults = json.loads(text), cls()
        sections = [
            config,
            *(value for value in config.values() if isinstance(value, dict)),
        ]

        def get_service_setting(key: str, default: float) -> float:
            return next(
                (section[key] for section in sections if key in section), default
            )

        return cls(
            weights={**defaults.weights, **config.get("weights", {})},
            low_quantile=config.get("q05", defaults.low_quantile),
            high_quantile=config.get("q95", defaults.high_quantile),
            as_of=date.fromisoformat(config.get("as_of", defaults.as_of.isoformat())),
            shortlist_size=config.get("shortlist_size", defaults.shortlist_size),
            batch_size=get_service_setting("batch_size", defaults.batch_size),
            attempt_limit=get_service_setting("max_retries", defaults.attempt_limit),
            retry_wait=get_service_setting("retry_sleep_seconds", defaults.retry_wait),
            timeout=get_service_setting("timeout_seconds", defaults.timeout),
        )


DEFAULT_PARAMS = SelectionParams()
