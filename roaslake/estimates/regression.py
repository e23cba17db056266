"""Linear models whose predictions are SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from roaslake.functions.sql import literal, named_columns


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature. Features are SQL expressions."""

    intercept: float
    weights: Mapping[str, float]
    residual_deviation: float = 0.0

    def contribution(self, features: Iterable[str]) -> str:
        """Return SQL for the weighted sum of the given features."""
        terms = (
            f"{literal(self.weights[feature])} * double({feature})"
            for feature in features
        )
        return f"({' + '.join(terms) or '0'})"

    @property
    def prediction(self) -> str:
        return f"({literal(self.intercept)} + {self.contribution(self.weights)})"


def fit_least_squares(
    df: DataFrame, label: str, features: Sequence[str]
) -> LinearModel:
    """Fit an ordinary least squares model of ``label`` in a single pass over the data.

    Only the covariance matrix is collected. Its pseudo-inverse gives an exact fit even for constant
    or collinear features, where MLlib's solver would fall back to an approximation. For empty
    input, the model predicts 0.
    """
    num_terms = len(features) + 1
    terms_expr = f"array({', '.join(f'double({term})' for term in (*features, label))})"
    moments = (
        df.selectExpr(f"{terms_expr} AS terms")
        .selectExpr("terms", "posexplode(terms) AS (i, x)")
        .selectExpr("i", "x", "posexplode(terms) AS (j, y)")
        .groupBy("i", "j")
        .agg(*named_columns(mean="avg(x)", covariance="covar_pop(x, y)"))
    )
    means = np.zeros(num_terms)
    covariance = np.zeros((num_terms, num_terms))
    for row in moments.collect():
        means[row.i], covariance[row.i, row.j] = row.mean, row.covariance

    scale = np.sqrt(np.diag(covariance))[:-1]
    scale[scale == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    label_covariance = covariance[:-1, -1]
    weights = (
        np.linalg.pinv(correlation, rcond=1e-12) @ (label_covariance / scale) / scale
    )
    return LinearModel(
        intercept=float(means[-1] - means[:-1] @ weights),
        weights=dict(zip(features, weights.tolist())),
        residual_deviation=float(
            np.sqrt(max(covariance[-1, -1] - label_covariance @ weights, 0))
        ),
    )
