"""Run parameters of a detection run."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Epoch seconds of 2026-03-22 00:00 UTC: the split between history and current
# period used by the bundled search log.
DEFAULT_CUTOFF = 1774137600


@dataclass(frozen=True)
class DetectionParams:
    """Thresholds of the detection run.

    cutoff         epoch seconds; time < cutoff is history, time >= cutoff current
    epsilon        smoothing weight for URLs a query never had in history
    min_kld        a query's divergence must be strictly above this
    min_users      a pair needs strictly more distinct current users than this
    min_focusness  a group is focused when its focusness is strictly above this
    min_variance   a candidate group is correlated when its leading component
                   explains strictly more than this share of the matrix
    min_dim        spectral candidates need at least this many users and queries
    top_queries    how many queries to list per correlated group
    default_limit  the page size that does not count as a non-default limit
    """

    cutoff: float = DEFAULT_CUTOFF
    epsilon: float = 0.001
    min_kld: float = 0.05
    min_users: int = 1000
    min_focusness: float = 0.9
    min_variance: float = 0.6
    min_dim: int = 3
    top_queries: int = 100
    default_limit: str = "10"

    def __post_init__(self) -> None:
        if not self.epsilon > 0:
            raise ValueError("epsilon must be positive")
        if self.min_dim < 1 or self.top_queries < 1:
            raise ValueError("min_dim and top_queries must be positive")

    def with_(self, **changes) -> "DetectionParams":
        return replace(self, **changes)
