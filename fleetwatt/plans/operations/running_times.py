"""A model of how long trips really take, to improve on the timetable.

A trip's time is its planned time multiplied by one factor for each of its traits: the hour, the
kind of day, the route and so on. Each trait's factors are fitted to what the traits before it left
unexplained, and are pulled towards 1 where few trips support them. The model is an ordinary table
with a row per factor, so it can grow with the network and planners can read it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct, to_json, weekday

from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.skew import salted_join
from fleetwatt.plans.operations.trips import complete_trips
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# The traits, from the best supported to the most specific, and the columns that make up each.
FEATURES = {
    "hour": ("start_hour",),
    "weekday": ("weekday",),
    "route": ("route",),
    "route_by_hour": ("route", "direction", "start_hour"),
}
_FEATURE_COLUMNS = ["route", "direction", "start_hour", "weekday"]

# Each factor is fitted as if this many more trips had matched the prediction without it.
PRIOR_TRIPS = {"hour": 1, "weekday": 2, "route": 1, "route_by_hour": 50}

TRIP_MODEL = TableSpec(
    "trip_duration_model", "trait string, level string, log_factor double, trips bigint"
)
TRIP_PREDICTIONS = TableSpec(
    "trip_duration_predictions",
    """day date, route string, direction string, start_hour int, planned_seconds bigint, actual_seconds bigint,
    predicted_seconds double""",
    day="day",
)
TRIP_MODEL_ERRORS = TableSpec(
    "trip_duration_errors", "trips bigint, model_error double, timetable_error double"
)


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """The complete trips that have every trait and positive durations."""
    complete = complete_trips(trips).drop("vehicle", "metres").dropna()
    return complete.filter("planned_seconds > 0 AND actual_seconds > 0")


def _feature_level(trait: str) -> Column:
    return to_json(struct(*FEATURES[trait]))


def _apply_factors(rows: DataFrame, model: DataFrame, trait: str) -> DataFrame:
    """Add a trait's log factors to the ``explained`` column. An unknown level adds nothing."""
    factors = model.filter(col("trait") == trait).select("level", "log_factor")
    joined = rows.withColumn("level", _feature_level(trait)).join(
        factors, "level", "left"
    )
    return joined.withColumn(
        "explained", expr("explained + coalesce(log_factor, 0)")
    ).drop("level", "log_factor")


def fit_factors(trips: DataFrame) -> DataFrame:
    """Fit the model. The trips are scanned once; the fit runs on their totals per combination of traits."""
    cells = materialize(
        trips.withColumn("weekday", weekday("day"))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            count("*").alias("trips"),
            avg(expr("ln(actual_seconds / planned_seconds)")).alias("log_ratio"),
        )
    ).withColumn("explained", lit(0.0))
    fitted = []
    for trait, prior in PRIOR_TRIPS.items():
        factors = cells.groupBy(
            lit(trait).alias("trait"), _feature_level(trait).alias("level")
        ).agg(
            (
                expr("sum(trips * (log_ratio - explained))") / (F.sum("trips") + prior)
            ).alias("log_factor"),
            F.sum("trips").alias("trips"),
        )
        fitted.append(materialize(factors))
        cells = _apply_factors(cells, fitted[-1], trait)
    return union_by_name(fitted)


def predict_durations(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``. With an empty model it is the planned time.

    The factors are combined once per distinct combination of traits, so the trips are joined once,
    and never on a key as coarse as the weekday.
    """
    rows = trips.withColumn("weekday", weekday("day"))
    cells = rows.select(*_FEATURE_COLUMNS).distinct().withColumn("explained", lit(0.0))
    for trait in FEATURES:
        cells = _apply_factors(cells, model, trait)
    rows = salted_join(rows, materialize(cells), _FEATURE_COLUMNS, "left")
    return rows.withColumn(
        "predicted_seconds", expr("planned_seconds * exp(explained)")
    ).drop("weekday", "explained")


def compute_mean_absolute_errors(predictions: DataFrame) -> DataFrame:
    """The mean absolute error of the model and of the timetable, in seconds."""
    return predictions.selectExpr(
        "count(*) AS trips",
        "avg(abs(predicted_seconds - actual_seconds)) AS model_error",
        "avg(abs(planned_seconds - actual_seconds)) AS timetable_error",
    )


def trip_duration_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train_before: date = date(2024, 3, 18)
) -> DataFrame:
    """Learn running times from the trips before a date, and predict the later ones with the stored model.

    The errors of model and timetable on those later trips go to ``trip_duration_errors``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "trip_duration_model")
    with warehouse.load(TRIP_MODEL) as model:
        trips = filter_valid_trips(read_table(spark, source_dir, "trip_details"))
        model.replace(fit_factors(trips.filter(col("day") < train_before)))
    with warehouse.load(TRIP_PREDICTIONS) as predictions:
        predictions.replace(
            predict_durations(trips.filter(col("day") >= train_before), model.read())
        )
    with warehouse.load(TRIP_MODEL_ERRORS) as errors:
        errors.replace(compute_mean_absolute_errors(predictions.read()))
    return predictions.read()
