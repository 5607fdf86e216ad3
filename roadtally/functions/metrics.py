"""Aggregate expressions for evaluating predictions against observed counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTUAL = "actual_traffic_volume"
PREDICTED = "predicted_traffic_volume"

_RESIDUAL = f"({ACTUAL} - {PREDICTED})"
_ABSOLUTE_ERROR = f"sum(abs({_RESIDUAL}))"
_SQUARED_ERROR = f"sum({_RESIDUAL} * {_RESIDUAL})"

_FORMULAS = {
    "mae": f"{_ABSOLUTE_ERROR} / count(*)",
    "rmse": f"sqrt({_SQUARED_ERROR} / count(*))",
    "r_squared": f"""CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min({ACTUAL}) = max({ACTUAL}) THEN double({_SQUARED_ERROR} = 0)
        ELSE 1 - try_divide({_SQUARED_ERROR}, var_pop({ACTUAL}) * count(*)) END""",
    "wape_percent": f"try_divide(100 * {_ABSOLUTE_ERROR}, sum(abs({ACTUAL})))",
}
METRICS = tuple(_FORMULAS)


def residual() -> Column:
    """Return actual minus predicted. Positive values indicate underprediction."""
    return F.expr(_RESIDUAL)


def error_metrics() -> list[Column]:
    """Return the row count and the four error metrics, all of which support partial aggregation.

    R-squared is null for a single row. For constant actuals it is 1 if every prediction is exact, otherwise 0.
    WAPE is null when the total actual volume is zero.
    """
    return [
        F.expr(f"{formula} AS {name}")
        for name, formula in {"observations": "count(*)", **_FORMULAS}.items()
    ]


def round_for_ranking(metric: str) -> Column:
    """Round a metric to six decimals so floating-point summation order does not affect rankings."""
    return F.round(metric, 6)
