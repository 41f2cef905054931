"""Slow but exact reference implementations of logistic regression and its metrics, to validate the Spark versions."""

import numpy as np
import pandas as pd

from leadsieve.models.preprocessing import FeatureSet


def exact_logistic(
    pdf: pd.DataFrame, is_train: pd.Series, features: FeatureSet, balanced: bool = True
) -> tuple[pd.Series, pd.Series]:
    """Fit by Newton's method on dense inputs, and return the coefficients by term and each row's probability."""
    numeric = pdf[list(features.numbers)].astype(float)
    categorical = pdf[list(features.categories)]
    numeric = numeric.fillna(numeric[is_train].median())
    numeric = (numeric - numeric[is_train].mean()) / numeric[is_train].std(
        ddof=0
    ).replace(0, 1)
    one_hot = pd.get_dummies(
        categorical.fillna(categorical[is_train].mode().iloc[0]), dtype=float
    )
    one_hot = one_hot.loc[:, one_hot[is_train].any()]
    design_matrix = pd.concat(
        [numeric.add_prefix("num__"), one_hot.add_prefix("cat__")], axis=1
    ).assign(intercept=1.0)

    x = design_matrix[is_train].to_numpy()
    y = pdf["label"][is_train].to_numpy()
    weights = len(y) / (2 * np.bincount(y))[y] if balanced else 1
    penalty = np.diag((design_matrix.columns != "intercept").astype(float))
    coefficients = np.zeros(x.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (probs - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * probs * (1 - probs)) @ x + penalty, gradient
        )
    return (
        pd.Series(coefficients, design_matrix.columns),
        (1 + np.tanh(design_matrix @ coefficients / 2)) / 2,
    )


def exact_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    margins = scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    return float((np.sign(margins).mean() + 1) / 2)
