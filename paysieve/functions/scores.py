"""Score transforms and decision rules. A *margin* is a score in log-odds; its sigmoid is the *probability*."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTED_DECIMALS = 4


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def softplus(margin: Column) -> Column:
    """Compute ln(1 + exp(margin)) without overflow or loss of precision for small values."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def round_for_reporting(probability: Column | str) -> Column:
    """Round a probability for display. Decisions always use the unrounded value."""
    return F.round(probability, REPORTED_DECIMALS)


@dataclass(frozen=True)
class DecisionRule:
    """A threshold for flagging a score as fraud, expressed as both a probability and a margin."""

    name: str
    probability: float
    margin: float
    inclusive: bool = False
    prefers_margin: bool = False

    @property
    def scale(self) -> str:
        """The name of the score column that the rule applies to."""
        return "margin" if self.prefers_margin else "probability"

    def flags_probability(self, score: Column) -> Column:
        return score >= self.probability if self.inclusive else score > self.probability

    def flags_margin(self, score: Column) -> Column:
        return score >= self.margin if self.inclusive else score > self.margin

    def flags(self) -> Column:
        """Return whether a row is flagged as fraud. Expects ``margin`` and ``probability`` columns."""
        if self.prefers_margin:
            return self.flags_margin(F.col("margin"))
        return self.flags_probability(F.col("probability"))

    def label(self) -> Column:
        """Return :meth:`flags` as 1 or 0."""
        return self.flags().cast("int")


# Decision thresholds, in order: live scoring, then evaluation of the subsampled tree ensemble, the neural
# network and the large tree ensemble.
SERVING = DecisionRule("serving", probability=0.7, margin=math.log(7 / 3))
ABOVE_HALF = DecisionRule("above_half", probability=0.5, margin=0.0)
AT_LEAST_HALF = DecisionRule("from_half", probability=0.5, margin=0.0, inclusive=True)
MARGIN_HALF = DecisionRule(
    "margin_half", probability=1 / (1 + math.exp(-0.5)), margin=0.5, prefers_margin=True
)
RULES = (SERVING, ABOVE_HALF, AT_LEAST_HALF, MARGIN_HALF)
