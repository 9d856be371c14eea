"""Entry points for forecasts. Models train on flights before ``first_forecast_day`` and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.forecasts import models
from tarmac.plans.forecasts.features import FIRST_FORECAST_DAY, build_flight_features
from tarmac.sources.tables import Source, Tables, open_tables


def forecast_flight_passengers(
    spark: SparkSession, source: Source, first_forecast_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each flight's final passenger count two weeks before departure."""
    return models.forecast_flight_passengers(
        _load_flight_features(open_tables(spark, source), first_forecast_day)
    )


def predict_pair_sellout(
    spark: SparkSession, source: Source, first_forecast_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict, two weeks ahead, the probability that a flight sells out of seat pairs not split by the aisle."""
    return models.predict_pair_sellout(
        _load_flight_features(open_tables(spark, source), first_forecast_day)
    )


def _load_flight_features(tables: Tables, first_forecast_day: date) -> DataFrame:
    return build_flight_features(
        tables.flights,
        tables.aircraft_seats,
        tables.bookings,
        tables.passengers,
        first_forecast_day,
    )
