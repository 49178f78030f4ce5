"""Forecast and recommendation settings.

Bars are indexed by recency ``r``: 1 is a ticker's latest bar, 2 the previous one, and so on.
"""

from dataclasses import dataclass

# Published regressor names. Ties on error are broken in this order.
MODEL_NAMES = ("lrm", "tree", "forest", "gradient")

# Curve distances are rounded for both reporting and ranking; price gaps are rounded only for ranking.
DISTANCE_DECIMALS = 5
PRICE_GAP_DECIMALS = 8

# Default lengths, in bars, of the training period, the scoring period and the comparison window.
TRAIN_LEN = 90
SCORE_LEN = 90
WINDOW = 90

# Default number of nearest neighbors to keep, and the maximum number to show.
SHORTLIST = 6
LIMIT = 10

# Feature option that selects both the open and close prices.
BOTH_PRICES = "open_close"

# Maximum number of documents per bulk request.
BULK_SIZE = 180


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class BarRequirements:
    """A job's input requirements per ticker: finite prices at every recency from ``first`` to ``last``."""

    last: int
    first: int = 1
    opens: bool = True
    nonzero_base: bool = False
    positive: bool = False


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the decision tree, the random forest (same depth and bins) and gradient-boosted trees."""

    depth: int = 5
    bins: int = 30
    forest_trees: int = 3
    boosted_trees: int = 10
    boosted_depth: int = 3
    boosted_bins: int = 32
    learning_rate: float = 0.1
    seed: int = 1

    def __post_init__(self) -> None:
        _require(
            min(self.depth, self.boosted_depth) >= 0, "tree depths must not be negative"
        )
        _require(min(self.bins, self.boosted_bins) >= 2, "trees need at least 2 bins")
        _require(
            min(self.forest_trees, self.boosted_trees) >= 1,
            "ensembles need at least 1 tree",
        )

    @property
    def boosted_weights(self) -> list[float]:
        """Boosted tree weights: 1.0 for the first tree and the learning rate for the rest."""
        return [1.0] + [self.learning_rate] * (self.boosted_trees - 1)


@dataclass(frozen=True)
class DescentSettings:
    """Settings for full-batch gradient descent with step size ``step / sqrt(t)`` at iteration ``t``."""

    step: float = 0.001
    max_steps: int = 100_000
    tolerance: float = 0.001
    max_weight: float = 1e300


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for training on ``train_len`` older bars and forecasting mid prices of the latest ``score_len`` bars.

    Attributes:
        feature: input price for the models: ``close``, ``open``, or ``open_close`` for both.
        feature_lag: number of bars by which the feature lags its label.
        truth_lag: number of bars by which the reported actual price lags its date.
        trim: number of bars dropped from the most recent end of both periods.
        solver: linear regression solver, ``exact`` or ``descent``.
        predict_with: model used for the forecast; defaults to each ticker's best model.
        max_rmse: tickers are skipped unless their best model's training RMSE is below this threshold.
    """

    train_len: int = TRAIN_LEN
    score_len: int = SCORE_LEN
    feature: str = "close"
    feature_lag: int = 1
    truth_lag: int = 0
    trim: int = 0
    solver: str = "exact"
    predict_with: str | None = None
    max_rmse: float | None = None
    trees: TreeSettings = TreeSettings()
    descent: DescentSettings = DescentSettings()

    def __post_init__(self) -> None:
        _require(
            min(self.feature_lag, self.truth_lag, self.trim) >= 0,
            "lags and trim must not be negative",
        )
        _require(
            self.train_len > self.trim, "the training period must hold at least 1 bar"
        )
        _require(self.score_len >= self.trim, "the scoring period must not be negative")
        _require(
            self.feature in ("close", "open", BOTH_PRICES),
            "feature must be 'close', 'open' or 'open_close'",
        )
        _require(
            self.solver in ("exact", "descent"), "solver must be 'exact' or 'descent'"
        )
        _require(
            self.solver == "exact" or self.feature != BOTH_PRICES,
            "descent fits a single feature",
        )
        _require(
            self.predict_with in (None, *MODEL_NAMES),
            f"predict_with must be one of {MODEL_NAMES}",
        )

    @classmethod
    def as_written(
        cls, train_len: int = TRAIN_LEN, score_len: int = SCORE_LEN, **kwargs
    ) -> "ForecastSettings":
        """Return settings with the legacy alignment, for comparison with previously indexed documents.

        This is not a valid forecast: the feature comes from the label's own day (target leakage), the actual price
        lags its date by a training period, and the linear model is used regardless of the document's model name.
        """
        return cls(
            train_len,
            score_len,
            feature_lag=0,
            truth_lag=train_len,
            trim=1,
            solver="descent",
            predict_with="lrm",
            max_rmse=1000.0,
            **kwargs,
        )

    @property
    def score_span(self) -> range:
        """Recency range of the bars to forecast."""
        return range(1 + self.trim, self.score_len + 1)

    @property
    def train_span(self) -> range:
        """Recency range of the bars whose mid prices are the training labels."""
        return range(
            self.score_len + 1 + self.trim, self.score_len + self.train_len + 1
        )

    @property
    def needs(self) -> BarRequirements:
        """Required bars: the training and scoring periods, the preceding bar and any lookback for the lags."""
        lookback = max(self.train_len + max(self.feature_lag, 1), self.truth_lag)
        return BarRequirements(first=1 + self.trim, last=self.score_len + lookback)


# Train on the latest bars to forecast the next trading session.
NEXT_SESSION = ForecastSettings(score_len=0)


@dataclass(frozen=True)
class RecommendSettings:
    """Settings to compare the last ``window`` bars, keep the ``shortlist`` nearest tickers and show up to ``limit``."""

    window: int = WINDOW
    shortlist: int = SHORTLIST
    limit: int = LIMIT

    def __post_init__(self) -> None:
        _require(self.window >= 2, "the window must hold at least 2 bars")
        _require(
            min(self.shortlist, self.limit) >= 1,
            "shortlist and limit must be at least 1",
        )

    @property
    def needs(self) -> BarRequirements:
        """Required bars: the window's closes and the preceding close, which is the base price for returns."""
        return BarRequirements(last=self.window + 1, opens=False, nonzero_base=True)
