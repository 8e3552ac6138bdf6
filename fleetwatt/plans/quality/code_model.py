"""Predict an infraction's code from its description, for notes that the fixed rules do not match.

The model is naive Bayes over the distinct words of a note. It is stored as a table with one row per
co-occurring word and code, so training is a count aggregation, inference is a join, and the
vocabulary never has to fit on one machine. Weights are decimals, so scores do not depend on
summation order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from fleetwatt.functions.numbers import EXACT_DECIMAL_TYPE
from fleetwatt.functions.rules import is_true
from fleetwatt.functions.text import strip_accents
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.skew import salted_join
from fleetwatt.plans.quality.cases import INFRACTIONS, read_cases
from fleetwatt.session import materialize
from fleetwatt.warehouse import TableSpec, Warehouse

# Sentinel token for the model rows that hold each code's prior. It never occurs in a note.
PRIOR_TOKEN = ""

# Additive smoothing: the pseudocount for every (word, code) pair.
SMOOTHING = 0.5

# A code's score is the sum of its rows' ``weight`` plus ``per_word`` for each in-vocabulary word.
# ``counts_word`` is true on one row per word, so in-vocabulary words can be counted in the same pass.
CODE_MODEL = TableSpec(
    "infraction_code_model",
    f"word string, code string, weight {EXACT_DECIMAL_TYPE}, per_word {EXACT_DECIMAL_TYPE}, counts_word boolean",
)
CODE_PREDICTIONS = TableSpec(
    "infraction_code_predictions",
    "case_id bigint, code string, predicted_code string, confidence double",
)
CODE_ACCURACY = TableSpec(
    "infraction_code_accuracy",
    "cases bigint, accuracy double, baseline_accuracy double",
)


def _tokenize_note() -> Column:
    return array_distinct(
        regexp_extract_all(lower(strip_accents("note")), lit(r"[\p{L}0-9]+"), 0)
    )


def fit_code_model(cases: DataFrame) -> DataFrame:
    """Fit the model from word counts per code. Input cases must have both a ``note`` and a ``code``."""
    tokens = cases.select(
        "code", explode(array_append(_tokenize_note(), PRIOR_TOKEN)).alias("word")
    )
    counts = materialize(tokens.groupBy("word", "code").agg(count("*").alias("notes")))
    is_word = col("word") != PRIOR_TOKEN
    vocabulary = (
        counts.filter(is_word).groupBy("word").agg(F.min("code").alias("first_code"))
    )
    word_weights = counts.join(vocabulary, "word").select(
        "word",
        "code",
        log1p(col("notes") / SMOOTHING).alias("weight"),
        expr("code = first_code AS counts_word"),
    )
    smoothed_total = (
        col("words")
        + SMOOTHING * vocabulary.selectExpr("greatest(count(*), 1)").scalar()
    )
    priors = (
        counts.groupBy("code")
        .agg(
            F.max("notes").alias("cases"),
            F.sum(when(is_word, col("notes")).otherwise(0)).alias("words"),
        )
        .select(
            lit(PRIOR_TOKEN).alias("word"),
            "code",
            log("cases").alias("weight"),
            log(SMOOTHING / smoothed_total).alias("per_word"),
        )
    )
    return union_by_name([word_weights, priors])


def join_word_weights(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Join each case's tokens to the model weights, salting the join to handle skew from frequent words."""
    tokens = cases.select("case_id", explode(_tokenize_note()).alias("word"))
    return salted_join(
        tokens, model.filter(col("word") != PRIOR_TOKEN), ["word"], "inner"
    )


def predict_codes(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Return each case's actual ``code``, its most likely code and the probability of that prediction.

    The prediction and probability are null for an empty model. Priors are the same for every case,
    so they are attached as a single array and excluded from the join.
    """
    case_weights = (
        join_word_weights(cases, model)
        .groupBy("case_id", "code")
        .agg(F.sum("weight").alias("weight"), count_if("counts_word").alias("known"))
        .groupBy("case_id")
        .agg(
            expr("map_from_entries(collect_list(struct(code, weight))) AS weights"),
            F.sum("known").alias("known"),
        )
    )
    priors = model.filter(col("word") == PRIOR_TOKEN)
    score_expr = "double(c.weight + coalesce(try_element_at(weights, c.code), 0)) + double(c.per_word) * coalesce(known, 0)"
    return (
        cases.select("case_id", "code")
        .join(case_weights, "case_id", "left")
        .withColumn(
            "codes",
            priors.agg(
                sort_array(collect_list(struct("code", "weight", "per_word")))
            ).scalar(),
        )
        .withColumn("scores", expr(f"transform(codes, c -> {score_expr})"))
        .withColumn("best", array_max("scores"))
        .selectExpr(
            "case_id",
            "code",
            "get(codes, int(array_position(scores, best)) - 1).code AS predicted_code",
            "try_divide(1, aggregate(scores, 0D, (odds, score) -> odds + exp(score - best))) AS confidence",
        )
    )


def compute_holdout_accuracy(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute accuracy on labelled cases, alongside a majority-class baseline."""
    majority_code = (
        model.filter(col("word") == PRIOR_TOKEN)
        .selectExpr("min_by(code, struct(-weight, code))")
        .scalar()
    )
    labelled_predictions = predictions.filter("code IS NOT NULL").withColumn(
        "commonest", majority_code
    )
    return labelled_predictions.selectExpr(
        "count(*) AS cases",
        "avg(int(code <=> predicted_code)) AS accuracy",
        "avg(int(code <=> commonest)) AS baseline_accuracy",
    )


def infraction_code_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Train on labelled infractions before ``train_before``, and predict codes for the rest with the stored model.

    Holdout accuracy is written to ``infraction_code_accuracy``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "infraction_code_model")
    is_training_case = (
        is_true(col("occurred_at").cast("date") < train_before)
        & col("code").isNotNull()
    )
    with warehouse.load(CODE_MODEL) as model_table:
        cases = materialize(
            read_cases(spark, source_dir, INFRACTIONS).filter("note IS NOT NULL")
        )
        model_table.replace(fit_code_model(cases.filter(is_training_case)))
    with warehouse.load(CODE_PREDICTIONS) as predictions_table:
        predictions_table.replace(
            predict_codes(cases.filter(~is_training_case), model_table.read())
        )
    with warehouse.load(CODE_ACCURACY) as accuracy_table:
        accuracy_table.replace(
            compute_holdout_accuracy(predictions_table.read(), model_table.read())
        )
    return predictions_table.read()
