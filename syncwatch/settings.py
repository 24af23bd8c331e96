"""Alert and model settings that affect results, and their defaults."""

from dataclasses import dataclass
from datetime import timedelta

# Connector states treated as broken by default, and those treated as broken regardless of config.
DEFAULT_BROKEN_STATES = "error,broken,incomplete,failed"
ALWAYS_BROKEN_STATES = ("error", "broken", "failed")


@dataclass(frozen=True)
class AlertSettings:
    """Alert rule thresholds and rate limits.

    Attributes:
        drop_pct: Minimum percentage decrease that triggers a drop alert.
        critical_drop_pct: Minimum percentage decrease that makes a drop critical.
        spike_pct: Minimum percentage increase that triggers a spike alert.
        zero_rule: Whether a decrease to zero rows is reported as its own issue instead of a drop.
        delay_multiplier: Scheduled sync intervals without a success before a connector is delayed.
        broken_states: Comma-separated connector states treated as broken.
        history_depth: Number of sync history entries evaluated by the volume rules.
        cooldown_minutes: How long to suppress alerts with the same key after one fires.
        max_poll_minutes: Maximum age of a poll before its fleet status is considered stale.
        model_alert_hours: Maximum age of a flagged prediction that can still trigger an alert.
        alert_on_breach: Whether a forecast breach alerts without an isolation forest anomaly.
        source_label: Display name of the monitored service in messages.
    """

    drop_pct: float = 20.0
    critical_drop_pct: float = 50.0
    spike_pct: float = 200.0
    zero_rule: bool = True
    delay_multiplier: float = 2.0
    broken_states: str = DEFAULT_BROKEN_STATES
    history_depth: int = 5
    cooldown_minutes: int = 60
    max_poll_minutes: int = 60
    model_alert_hours: int = 2
    alert_on_breach: bool = False
    source_label: str = "Provider"

    def __post_init__(self) -> None:
        if min(self.drop_pct, self.spike_pct, self.delay_multiplier) <= 0:
            raise ValueError(
                "drop_pct, spike_pct and delay_multiplier must be positive"
            )
        if min(self.cooldown_minutes, self.max_poll_minutes) < 0:
            raise ValueError(
                "cooldown_minutes and max_poll_minutes must not be negative"
            )

    @property
    def cooldown(self) -> timedelta:
        return timedelta(minutes=self.cooldown_minutes)

    @property
    def all_broken_states(self) -> list[str]:
        """Return the configured states, trimmed and lowercased, plus `ALWAYS_BROKEN_STATES`."""
        configured = {state.strip().lower() for state in self.broken_states.split(",")}
        return sorted(configured.union(ALWAYS_BROKEN_STATES) - {""})


@dataclass(frozen=True)
class ModelSettings:
    """Training and scoring settings for the isolation forest and forecast models.

    Attributes:
        lookback_days: Length of the training window.
        min_samples: Minimum rows per series, or syncs per connector, required to train a model.
        trees: Number of trees in each isolation forest.
        tree_rows: Number of rows sampled per tree, capped at the size of the series.
        contamination: Fraction of training rows that a forest classifies as anomalous.
        reported_threshold: Reference value displayed with scores. Not used for classification.
        seed: Random seed for the isolation forests.
        changepoint_prior_scale: Laplace prior scale for slope changes; larger is more flexible.
        interval_width: Target coverage probability of the prediction interval.
        horizon_hours: Forecast horizon past a connector's training data. 0 or None means 24 hours.
        align_forecasts: Compare a connector's total with the forecast at the sync time,
            instead of comparing each table's count with the forecast at the end of the horizon.
    """

    lookback_days: int = 90
    min_samples: int = 30
    trees: int = 100
    tree_rows: int = 256
    contamination: float = 0.05
    reported_threshold: float = -0.1
    seed: int = 42
    changepoint_prior_scale: float = 0.05
    interval_width: float = 0.95
    horizon_hours: int = 24
    align_forecasts: bool = False

    def __post_init__(self) -> None:
        if not self.horizon_hours:
            object.__setattr__(self, "horizon_hours", ModelSettings.horizon_hours)
        if self.min_samples < 2 or not 2 <= self.tree_rows < 2**16:
            raise ValueError(
                "min_samples must be at least 2, and tree_rows from 2 to 65535"
            )
        if min(self.lookback_days, self.trees, self.horizon_hours) < 1:
            raise ValueError(
                "lookback_days, trees and horizon_hours must be at least 1"
            )
        if not (0 < self.contamination <= 0.5 and 0 < self.interval_width < 1):
            raise ValueError(
                "contamination must lie in (0, 0.5] and interval_width in (0, 1)"
            )

    @property
    def lookback(self) -> timedelta:
        return timedelta(days=self.lookback_days)


DEFAULT_ALERT_SETTINGS = AlertSettings()
DEFAULT_MODEL_SETTINGS = ModelSettings()
