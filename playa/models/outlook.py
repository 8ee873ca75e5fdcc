"""Forecasts per county and week: the index in two weeks, and the probability of a sharp increase in four.

Both models train only on weeks whose outcome was known before ``test_from`` and score every week from
that date onward, so the results are an out-of-sample backtest.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.statistics import clamp
from playa.models.features import build_examples
from playa.plans.drought import MAX_DSCI
from playa.scratch import cached

# Ridge penalty strength, as an equivalent number of training examples. It shrinks a model with little
# history towards "no change" and has less effect as the training set grows.
PRIOR_EXAMPLES = 300


def forecast_index(
    panel_df: DataFrame, test_from: date, horizon_weeks: int = 2
) -> DataFrame:
    """Fit a ridge regression on the change in the index and return ``predicted_dsci`` with ``actual_dsci``."""
    train_df, test_df = _train_test_split(panel_df, test_from, horizon_weeks)
    with cached(
        train_df.selectExpr("features", "later_dsci - dsci AS change")
    ) as changes_df:
        count, mean, stddev = changes_df.selectExpr(
            "count(*)", "nvl(avg(change), 0)", "stddev_pop(change)"
        ).first()
        if stddev:
            ridge = LinearRegression(regParam=PRIOR_EXAMPLES / count, solver="normal")
            test_df = ridge.fit(
                changes_df.withColumn("label", F.col("change") / stddev)
            ).transform(test_df)
    predicted_change = F.col("prediction") * stddev if stddev else F.lit(mean)
    return test_df.select(
        "fips",
        "map_date",
        "dsci",
        F.col("later_dsci").alias("actual_dsci"),
        clamp(F.col("dsci") + predicted_change, 0.0, MAX_DSCI).alias("predicted_dsci"),
    )


def predict_worsening_risk(
    panel_df: DataFrame, test_from: date, horizon_weeks: int = 4, threshold: int = 50
) -> DataFrame:
    """Return the logistic regression ``risk`` of a rise of at least ``threshold`` points, with the actual outcome."""
    train_df, test_df = _train_test_split(panel_df, test_from, horizon_weeks)
    worsened = F.expr(f"later_dsci - dsci >= {threshold}")
    with cached(
        train_df.select("features", worsened.cast("double").alias("label"))
    ) as labelled_df:
        count, base_rate = labelled_df.selectExpr(
            "count(*)", "nvl(avg(label), 0)"
        ).first()
        risk = F.lit(base_rate)
        if 0 < base_rate < 1:
            # With imbalanced classes each example carries less information, so scale the penalty to match.
            logistic = LogisticRegression(
                regParam=PRIOR_EXAMPLES * base_rate * (1 - base_rate) / count, tol=1e-4
            )
            risk = _predict_probability(logistic.fit(labelled_df))
    return test_df.select(
        "fips", "map_date", "dsci", worsened.alias("worsened"), risk.alias("risk")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the predicted probability for ``features`` directly from the model coefficients.

    ``transform`` would ship the model to the executors, and its training summary references the SparkSession,
    which Spark 4.1 cannot serialize once any job has used an ``Observation``.
    """
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with(
        vector_to_array("features"), weights, lambda value, weight: value * weight
    )
    margin = (
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) + model.intercept
    )
    return 1 / (1 + F.exp(-margin))


def _train_test_split(
    panel_df: DataFrame, test_from: date, horizon_weeks: int
) -> tuple[DataFrame, DataFrame]:
    df = build_examples(panel_df, horizon_weeks)
    is_before_cutoff = F.col("map_date") < test_from - timedelta(weeks=horizon_weeks)
    return df.filter(is_before_cutoff & F.isnotnull("later_dsci")), df.filter(
        F.col("map_date") >= test_from
    )
