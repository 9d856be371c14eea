"""Linear models trained on past flights with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, expr, greatest, lit, when

from tarmac.plans.forecasts.features import with_historical_loads
from tarmac.sources.scratch import materialize_counted, materialize_measured

LATE_DEMAND_FEATURES = (
    "early_rows",
    "early_bookings",
    "early_vacant",
    "capacity",
    "capacity * usual_late_load",
    "capacity * usual_final_load",
)

SELLOUT_FEATURES = (
    "ln(1 + early_pairs)",
    "ln(1 + early_vacant)",
    "ln(capacity)",
    "early_vacant / capacity",
    "ln(usual_late_load)",
    "ln(usual_final_load)",
)

_REGULARISATION = 0.001

# The iteration limit is effectively disabled, so training stops only on convergence.
_TOLERANCE = 1e-6
_UNLIMITED = 2**31 - 1


def forecast_flight_passengers(features: DataFrame) -> DataFrame:
    """Forecast each upcoming flight's passenger row count as its early count plus predicted late demand."""
    features, training_count = materialize_counted(features, "is_past")
    flights = with_historical_loads(features)
    late_rows = lit(0.0)
    if training_count:
        estimator = LinearRegression(solver="normal", regParam=_REGULARISATION)
        late_rows = _fit_linear_score(
            estimator, flights, LATE_DEMAND_FEATURES, "final_rows - early_rows"
        )
    predicted = col("early_rows") + greatest(late_rows, lit(0.0))
    upcoming = flights.where("NOT is_past")
    return upcoming.select(
        "flight_code", "early_rows", "final_rows", predicted.alias("predicted_rows")
    )


def predict_pair_sellout(features: DataFrame) -> DataFrame:
    """Predict the probability that each upcoming flight with seats sells out of pairs not split by the aisle."""
    features, metrics = materialize_measured(
        features.where("capacity > 0"),
        past=count_if("is_past"),
        sold_out=expr("count_if(is_past AND sold_out)"),
    )
    flights = with_historical_loads(features)
    probability = lit((metrics["sold_out"] + 1) / (metrics["past"] + 2))
    if 0 < metrics["sold_out"] < metrics["past"]:
        estimator = LogisticRegression(
            regParam=_REGULARISATION, tol=_TOLERANCE, maxIter=_UNLIMITED
        )
        probability = 1 / (
            1
            + exp(-_fit_linear_score(estimator, flights, SELLOUT_FEATURES, "sold_out"))
        )
    probability = when(col("early_pairs") == 0, 1.0).otherwise(probability)
    return flights.where("NOT is_past").select(
        "flight_code", "sold_out", probability.alias("probability")
    )


def _fit_linear_score(
    estimator: Estimator, flights: DataFrame, feature_exprs: Sequence[str], label: str
) -> Column:
    """Fit the estimator on past flights and return its linear score as a column expression.

    Weights are rounded to six significant digits to mask nondeterminism from floating-point summation order.
    """
    vector = array_to_vector(
        expr(f"CAST(array({', '.join(feature_exprs)}) AS array<double>)")
    )
    training_data = flights.where("is_past").select(
        vector.alias("features"), expr(f"double({label}) AS label")
    )
    model = estimator.fit(training_data)
    terms = (
        f"{weight:.5e} * ({feature})"
        for weight, feature in zip(model.coefficients, feature_exprs)
    )
    return expr(" + ".join([f"{model.intercept:.5e}", *terms]))
