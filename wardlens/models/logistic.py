"""Logistic regression models, fitted with Spark ML and scored with native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.plans.frames import create_literal_df
from wardlens.plans.scratch import checkpoint
from wardlens.sources.store import Store

WEIGHT_COLUMN = "weight"
_INTERCEPT = "intercept"


def compress_to_weighted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in ``WEIGHT_COLUMN``.

    The features are small counts, so billions of rows reduce to far fewer weighted rows. Fitting
    on these is equivalent to fitting on the full input, without rescanning it in each iteration.
    """
    return checkpoint(df.groupBy(*columns).agg(F.count("*").alias(WEIGHT_COLUMN)))


def assemble_features(exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into the ``features`` vector column for Spark ML estimators."""
    return array_to_vector(F.array(*map(F.expr, exprs)).cast("array<double>")).alias(
        "features"
    )


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients on the original feature scale. Unfitted by default."""

    intercept: float = 0.0
    slopes: dict[str, float] = field(default_factory=dict)
    training_rows: int = 0
    positive_rows: int = 0

    @property
    def is_fitted(self) -> bool:
        """Whether the model was fitted on any training rows."""
        return self.training_rows > 0

    @classmethod
    def fit(
        cls, weighted_df: DataFrame, terms: Sequence[str], label: str
    ) -> "LogisticModel":
        """Fit by maximum likelihood on the output of ``compress_to_weighted_rows``.

        Returns an unfitted model unless both classes are present.
        """
        num_rows, num_positives = weighted_df.agg(
            F.sum(WEIGHT_COLUMN), F.sum(F.col(WEIGHT_COLUMN) * F.col(label))
        ).first()
        if not num_positives or num_positives == num_rows:
            return cls()
        estimator = LogisticRegression(
            labelCol=label, weightCol=WEIGHT_COLUMN, maxIter=200, tol=1e-9
        )
        fitted = estimator.fit(
            weighted_df.select(assemble_features(terms), label, WEIGHT_COLUMN)
        )
        slopes = dict(zip(terms, fitted.coefficients.toArray().tolist()))
        return cls(fitted.intercept, slopes, num_rows, num_positives)

    def formula(self) -> str:
        """Return a SQL expression for the positive-class probability; null if unfitted."""
        if not self.is_fitted:
            return "CAST(NULL AS DOUBLE)"
        terms = (f"{slope!r}D * {term}" for term, slope in sorted(self.slopes.items()))
        return f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))"

    def risk(self) -> Column:
        """Return ``formula`` as a column expression."""
        return F.expr(self.formula())

    def save(self, store: Store, name: str) -> DataFrame:
        """Save the model as a table with one row per term (empty if unfitted) and return it."""
        coefficients = {_INTERCEPT: self.intercept, **self.slopes}
        rows = [
            {"term": term, "coefficient": value} for term, value in coefficients.items()
        ]
        table = create_literal_df(store.spark, rows).withColumns(
            {
                "training_rows": F.lit(self.training_rows).cast("bigint"),
                "positive_rows": F.lit(self.positive_rows).cast("bigint"),
            }
        )
        return store.replace(name, table.filter(F.lit(self.is_fitted)))

    @classmethod
    def load(cls, store: Store, name: str) -> "LogisticModel":
        """Load the model stored under ``name``."""
        rows = store.read(name).collect()
        if not rows:
            return cls()
        slopes = {row.term: row.coefficient for row in rows}
        return cls(
            slopes.pop(_INTERCEPT), slopes, rows[0].training_rows, rows[0].positive_rows
        )
