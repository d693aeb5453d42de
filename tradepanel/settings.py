"""Configuration for a forecast run."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from tradepanel.functions.months import is_month_id, shift_month


@dataclass(frozen=True)
class ForecastWindow:
    """The training month range (inclusive) and target month of a forecast."""

    first_month: int
    last_month: int
    target_month: int

    def __post_init__(self) -> None:
        months = (self.first_month, self.last_month, self.target_month)
        if not all(map(is_month_id, months)):
            raise ValueError(f"Months must have the form YYYYMM, not {months}")
        if not self.first_month <= self.last_month < self.target_month:
            raise ValueError(
                f"Training months must be in order and before the target: {months}"
            )

    @classmethod
    def before(cls, target_month: int, first_month: int) -> "ForecastWindow":
        """Create a window that trains on `first_month` through the month before the target."""
        return cls(first_month, shift_month(target_month, -1), target_month)


@dataclass(frozen=True)
class PanelColumns:
    """Names of the core columns in an input panel. Outputs always use the default names.

    Rows are deduplicated per series and month by keeping the lowest `load_order`. If the panel
    has no such column, the row with the smallest value is kept, nulls last.
    """

    reporter: str = "reporter"
    product: str = "product_id_hs4"
    partner: str = "country_id"
    flow: str = "trade_flow_name"
    month: str = "month_id"
    value: str = "trade_value"
    load_order: str = "row_no"


@dataclass(frozen=True)
class ForecastSettings:
    """Thresholds and weights for the forecast model.

    Attributes:
        columns: Names of the panel's core columns.
        short_series_rows: Series with at most this many rows use the uncorrected baseline.
        backtest_rows: Number of trailing rows of each long series used as training targets.
        log_offset: Offset added to values before the log1p transform when computing residuals.
        target_lags: Lags of the target, in rows, used as features.
        causal_lags: If false, training rows take their lags from the end of the full series, which
            can leak their own target. Intended only for measuring the effect of target leakage.
        exogenous_columns: Candidate exogenous columns; None selects all non-core columns.
        exogenous_lags: Lags, in rows, evaluated for each candidate column.
        exogenous_count: Number of (column, lag) pairs to select.
        min_pairs: Minimum number of observations for a rank correlation.
        min_training_rows: Minimum number of training rows to fit a model for a reporter.
        huber_threshold: Scaled residual above which the loss is linear instead of quadratic.
        ridge: L2 regularization strength.
        rare_share: A series is rare if its fraction of positive rows is below this threshold.
        rare_floor: Lower bound on a rare series' correction, as a fraction of its recent level.
        rare_growth_cap: Upper bound on a rare series' correction, as a multiple of its last value.
            Takes precedence over `rare_floor`.
        blend_weight: Weight of the corrected forecast; the baseline has weight `1 - blend_weight`.
    """

    columns: PanelColumns = PanelColumns()
    short_series_rows: int = 6
    backtest_rows: int = 3
    log_offset: float = 1.0
    target_lags: tuple[int, ...] = (1, 2, 3, 6, 12)
    causal_lags: bool = True
    exogenous_columns: tuple[str, ...] | None = None
    exogenous_lags: tuple[int, ...] = (1, 3, 6)
    exogenous_count: int = 8
    min_pairs: int = 10
    min_training_rows: int = 20
    huber_threshold: float = 1.35
    ridge: float = 0.001
    rare_share: float = 0.30
    rare_floor: float = 0.2
    rare_growth_cap: float = 3.0
    blend_weight: float = 0.6

    def __post_init__(self) -> None:
        if (
            not self.exogenous_lags
            or min([*self.target_lags, *self.exogenous_lags]) < 1
        ):
            raise ValueError(
                "Lags must be at least 1, and there must be an exogenous lag to try"
            )
        if not 0 <= self.blend_weight <= 1:
            raise ValueError("The blend weight must lie between 0 and 1")
        if self.huber_threshold <= 1:
            raise ValueError("The Huber threshold must be above 1")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "ForecastSettings":
        """Create settings from parsed JSON, using defaults for missing keys."""
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        return cls(**fields | {"columns": PanelColumns(**config.get("columns", {}))})


DEFAULT_SETTINGS = ForecastSettings()
