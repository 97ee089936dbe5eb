"""Decision tree training configuration."""

from __future__ import annotations

from dataclasses import dataclass

from hangarcast import defaults


@dataclass(frozen=True)
class TreeSettings:
    """Features, sampling options and hyperparameters; the defaults give the baseline model.

    The baseline excludes the sensor mean. ``features`` may include ``sensor_avg`` if the input
    has that column, which LibSVM input does not. ``balance_factor=None`` disables undersampling.
    """

    features: tuple[str, ...] = defaults.FEATURES
    holdout_share: float = defaults.HOLDOUT_FRACTION
    balance_factor: float | None = defaults.BALANCE_FACTOR
    max_depth: int = defaults.MAX_DEPTH
    max_bins: int = defaults.MAX_BINS
    max_categories: int = defaults.MAX_CATEGORIES
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if not self.features or not set(self.features) <= set(
            defaults.FEATURES_WITH_SENSOR
        ):
            raise ValueError(
                f"features must be chosen from {defaults.FEATURES_WITH_SENSOR}"
            )
        if not 0 <= self.holdout_share < 1:
            raise ValueError(
                f"holdout_share must lie in [0, 1), got {self.holdout_share}"
            )
        if self.balance_factor is not None and self.balance_factor <= 0:
            raise ValueError(
                f"balance_factor must be above 0, got {self.balance_factor}"
            )


DEFAULT_TREE_SETTINGS = TreeSettings()
