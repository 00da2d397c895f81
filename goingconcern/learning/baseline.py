"""An interpretable logistic regression baseline for benchmarking tree models."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.names import quoted
from goingconcern.functions.risk import from_log_odds
from goingconcern.operators.statistics import compute_class_balance, profile_features
from goingconcern.schema import RATIOS
from goingconcern.session import create_local_df

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class Term:
    """A feature's scaling parameters and its coefficient in log odds per standard deviation."""

    feature: str
    mean: float | None
    sd: float | None
    coefficient: float = 0.0

    def standardised(self) -> str:
        """Return SQL for the z-score, which is 0 for nulls and zero-variance features."""
        if not self.sd:
            return "0D"
        return f"coalesce(({quoted(self.feature)} - {self.mean!r}D) / {self.sd!r}D, 0D)"


@dataclass(frozen=True)
class LogisticBaseline:
    """Logistic regression on standardised features.

    ``intercept`` is None if the training data has only one class, since no optimum exists.
    """

    intercept: float | None
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        companies: DataFrame,
        features: Sequence[str] = RATIOS,
        l2_penalty: float = 0.005,
    ) -> "LogisticBaseline":
        """Minimise mean log loss plus ``l2_penalty`` times the sum of squared coefficients."""
        feature_stats = {
            row.feature: row for row in profile_features(companies, features).collect()
        }
        terms = [
            Term(name, feature_stats[name].mean_value, feature_stats[name].sd)
            for name in features
        ]
        if any(
            row.companies == 0 for row in compute_class_balance(companies).collect()
        ):
            return cls(None, terms)
        vector = array_to_vector(
            F.array(*(F.expr(term.standardised()) for term in terms))
        )
        model = LogisticRegression(
            labelCol="bankrupt",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-10,
            maxIter=1000,
        ).fit(companies.select("bankrupt", vector.alias("features")))
        term_coefficients = zip(
            terms, model.coefficients.toArray().tolist(), strict=True
        )
        return cls(
            model.intercept,
            [replace(term, coefficient=c) for term, c in term_coefficients],
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticBaseline":
        """Rebuild a model from the output of its ``table`` method."""
        terms = {row.term: Term(*row) for row in table.collect()}
        return cls(terms.pop(_INTERCEPT).coefficient, list(terms.values()))

    def probability(self, at_least: float = 0.0) -> Column:
        """Return the bankruptcy probability, floored at ``at_least``. Features must be doubles."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        contributions = (
            f"{term.coefficient!r}D * {term.standardised()}" for term in self.terms
        )
        log_odds = F.expr(" + ".join([f"{self.intercept!r}D", *contributions]))
        return F.greatest(from_log_odds(log_odds), F.lit(at_least))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return an intercept row, then one row per feature with its scaling and coefficient."""
        rows = [(_INTERCEPT, None, None, self.intercept), *map(astuple, self.terms)]
        return create_local_df(
            spark, rows, "term string, mean double, sd double, coefficient double"
        )
