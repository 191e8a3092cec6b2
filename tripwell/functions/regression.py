"""Least squares regression as an aggregate expression, fitting one model per group in one pass."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

# Keeps the fit defined when all rows are identical, with negligible effect on other fits.
SMALL_RIDGE_PENALTY = 1e-6
# Two predictors are treated as collinear when 1 - R^2 between them is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_linear_regression(
    y: Column | str, x1: Column | str, x2: Column | str, ridge: float = 0.0
) -> Column:
    """Fit y = `intercept` + `slope1` * x1 + `slope2` * x2; return a struct of these and `rmse`.

    The three columns must be finite. Returns null if the solution is not unique, which a positive
    `ridge` penalty prevents. Uses centred moments, which merge across partitions and are
    numerically stable when the means are large.
    """
    var1 = var_pop(x1) + ridge
    var2 = var_pop(x2) + ridge
    cov12 = covar_pop(x1, x2)
    cov1 = covar_pop(x1, y)
    cov2 = covar_pop(x2, y)
    determinant = var1 * var2 - cov12 * cov12
    slope1 = try_divide(cov1 * var2 - cov2 * cov12, determinant)
    slope2 = try_divide(cov2 * var1 - cov1 * cov12, determinant)
    residual_variance = var_pop(y) - slope1 * cov1 - slope2 * cov2
    model = struct(
        (avg(y) - slope1 * avg(x1) - slope2 * avg(x2)).alias("intercept"),
        slope1.alias("slope1"),
        slope2.alias("slope2"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
    )
    return when(determinant > _COLLINEARITY_TOLERANCE * var1 * var2, model)


def predict(model: Column | Mapping[str, float], x1: Column, x2: Column) -> Column:
    return model["intercept"] + model["slope1"] * x1 + model["slope2"] * x2
