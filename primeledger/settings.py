"""Thresholds, weights and model parameters, with the job's default values."""

from __future__ import annotations

from dataclasses import dataclass, field

# The first season of source A; seasons before it come only from source B.
MODERN_FIRST_SEASON = "1996-97"


@dataclass(frozen=True)
class ScoringSettings:
    """Population rules of the season scores."""

    # Rate stats need real playing time: games * rounded minutes per game.
    min_exposure_minutes: float = 500.0
    # A season counts towards a prime when its peak z-score reaches this value.
    prime_threshold: float = 1.0
    # Out-of-sample baseline: the older games rule of the era comparison.
    baseline_min_games: int = 20


@dataclass(frozen=True)
class LinkageSettings:
    """Fixed-parameter Fellegi-Sunter model used to link old slugs to modern ids."""

    # Old careers must end in or after this season to be link candidates.
    old_last_season_from: str = "1992-93"
    # Modern careers must start in or before this season to be link candidates.
    modern_first_season_to: str = "2000-01"
    # Prior probability that two compared records match.
    prior: float = 0.6
    # Name comparison: m probability of an exact name-key match.
    name_m: float = 0.95
    # Year-gap comparison levels: (largest gap, m, u); the last level catches the rest.
    year_levels: tuple = (
        ("close", 1, 0.85, 0.3),
        ("near", 3, 0.002, 0.3),
        ("far", None, 0.0003, 0.4),
    )


@dataclass(frozen=True)
class Weights:
    """Weights of the four career scores in the composite; any non-negative scale."""

    peak: float = 35.0
    win: float = 30.0
    era: float = 20.0
    long: float = 15.0

    def as_tuple(self) -> tuple:
        return (self.peak, self.win, self.era, self.long)


DEFAULT_WEIGHTS = Weights()


@dataclass(frozen=True)
class TierSettings:
    """Bounds (inclusive) of the score tiers and longevity bands in descriptions."""

    elite: float = 3.0
    strong: float = 1.5
    long_band: float = 3.0
    durable_band: float = 1.0


@dataclass(frozen=True)
class ConfidenceBands:
    """Bounds of the crosswalk confidence bands."""

    high: float = 0.95
    medium: float = 0.80


@dataclass(frozen=True)
class RunSettings:
    """Everything one run of the job needs besides its inputs."""

    scoring: ScoringSettings = field(default_factory=ScoringSettings)
    linkage: LinkageSettings = field(default_factory=LinkageSettings)
    weights: Weights = field(default_factory=Weights)
    tiers: TierSettings = field(default_factory=TierSettings)
