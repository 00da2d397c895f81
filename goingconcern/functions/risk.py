"""Map bankruptcy probabilities to risk tiers and recommendations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_RISK_THRESHOLD = 0.5

_PROBABILITY_EPSILON = 1e-9


def is_valid_probability(probability: Column) -> Column:
    """Check that a probability is in [0, 1]. Failed calls log null, NaN or out-of-range values."""
    return probability.isNotNull() & probability.between(0, 1)


def risk_tier(is_high_risk: Column) -> Column:
    """Return 'High Risk' or 'Low Risk', or null if the flag is null."""
    return F.when(is_high_risk, "High Risk").when(~is_high_risk, "Low Risk")


def recommendation_columns(
    probability: Column, threshold: float = HIGH_RISK_THRESHOLD
) -> list[Column]:
    """Build the ``risk`` and ``recommendation`` columns. Both are null for a null probability."""
    is_high_risk = probability >= threshold
    recommendation = F.when(is_high_risk, "Avoid").when(~is_high_risk, "Invest")
    return [
        risk_tier(is_high_risk).alias("risk"),
        recommendation.alias("recommendation"),
    ]


def to_log_odds(probability: Column) -> Column:
    """Convert a probability to log odds, using an epsilon to keep the result finite at 0 and 1."""
    return F.log(
        (probability + _PROBABILITY_EPSILON) / (1 + _PROBABILITY_EPSILON - probability)
    )


def from_log_odds(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))
