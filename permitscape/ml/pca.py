"""Principal component analysis (PCA) of standardized feature vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from permitscape.functions.sql_text import double


def principal_components(
    df: DataFrame, n_features: int, n_components: int = 2
) -> DataFrame:
    """Add component scores (``pc1``, ...) and explained variance ratios (``pc1_ratio``, ...).

    Points must be mean-centred, and rows with a null ``point`` are dropped. One aggregation
    computes the covariance matrix, whose size depends only on ``n_features``. For reproducibility,
    each component's sign makes its largest loading positive. Ratios are null if all points are equal.
    """
    points_df = df.filter("point IS NOT NULL")
    rows, columns = np.tril_indices(n_features)
    covariance_exprs = [
        f"coalesce(avg(point[{a}] * point[{b}]), 0)" for a, b in zip(rows, columns)
    ]
    covariance = np.zeros((max(n_features, n_components),) * 2)
    covariance[rows, columns] = points_df.selectExpr(*covariance_exprs).first()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")

    scores, variance_ratios = {}, {}
    for component in range(1, n_components + 1):
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
        terms = [
            f"point[{index}] * {double(loadings[index])}" for index in range(n_features)
        ]
        scores[f"pc{component}"] = expr(" + ".join(terms))
        variance_ratios[f"pc{component}_ratio"] = expr(
            f"try_divide({double(max(eigenvalues[-component], 0))}, {double(covariance.trace())})"
        )
    return points_df.withColumns(scores | variance_ratios)
