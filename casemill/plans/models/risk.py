"""Logistic regression for the risk that a region misses the application timeliness benchmark next month."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sqrt,
)

from casemill.functions.months import is_valid_month, month_index, to_month_index
from casemill.functions.ratios import array_median
from casemill.plans.gold.facts import is_governed_region
from casemill.plans.reports.processing import aggregate_timeliness
from casemill.sources.store import get_current_release_path, new_release
from casemill.vocabulary import APPLICATIONS, BENCHMARK_RATE

_REGION_KEY = ("agency_id", "region_code")
_FEATURES = ("last_margin", "quarter_margin", "half_year_margin", "half_year_misses")


def build_region_month_features(timeliness: DataFrame) -> DataFrame:
    """Return the timeliness rate, trailing-window features and next-month `missed` label per region and month."""
    disposed = col("disposed_count")
    index = col("index")
    valid_df = timeliness.filter(
        (col("processing_type") == APPLICATIONS)
        & is_governed_region()
        & is_valid_month("reporting_month")
        & (disposed > 0)
        & col("timely_count").between(0, disposed)
    )

    def over_months(aggregate: Column, start: int, end: int) -> Column:
        # Each region has one row per month here, so window partitions stay small.
        return aggregate.over(
            Window.partitionBy(*_REGION_KEY).orderBy(index).rangeBetween(start, end)
        )

    # Use a z-score against the benchmark, since small regions are more likely to cross it by chance.
    # The asinh transform keeps a single outlier month from dominating the others.
    standard_error = sqrt(BENCHMARK_RATE * (1 - BENCHMARK_RATE) / col("total_disposed"))
    margin = asinh((col("timeliness_rate") - BENCHMARK_RATE) / standard_error)
    return (
        aggregate_timeliness(valid_df, [*_REGION_KEY, "reporting_month"])
        .select(
            *_REGION_KEY,
            to_month_index("reporting_month").alias("index"),
            col("timeliness_rate").alias("last_rate"),
            (col("timeliness_rate") < BENCHMARK_RATE).alias("is_miss"),
            margin.alias("last_margin"),
        )
        .withColumns(
            {
                "quarter_margin": array_median(
                    over_months(collect_list("last_margin"), -2, 0)
                ),
                "half_year_margin": array_median(
                    over_months(collect_list("last_margin"), -5, 0)
                ),
                "half_year_misses": over_months(
                    avg(col("is_miss").cast("double")), -5, 0
                ),
                "missed": over_months(F.max("is_miss"), 1, 1),
            }
        )
    )


def train(history: DataFrame, origin: str, model_path: str) -> None:
    """Fit the model on the labels available as of `origin` and save it as a new release at `model_path`."""
    spark = history.sparkSession
    labeled_df = history.filter(
        (col("index") < month_index(origin)) & isnotnull("missed")
    )
    examples = labeled_df.select(
        col("missed").cast("double").alias("label"), *_FEATURES
    )
    # Add one zero-feature example per class so the fit is defined when history is short or has only one class.
    prior = spark.range(2, numPartitions=1).select(
        col("id").cast("double"), *(lit(0.0) for _ in _FEATURES)
    )
    training_df = _with_feature_vector(examples.union(prior))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4
    ).fit(training_df)
    with new_release(spark, model_path) as folder:
        model.save(folder)


def load_model(
    spark: SparkSession, model_path: str
) -> GeneralizedLinearRegressionModel:
    return GeneralizedLinearRegressionModel.load(
        get_current_release_path(spark, model_path)
    )


def score(
    history: DataFrame, origin: str, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Predict the next-month miss probability for each region with a rate in the `origin` month."""
    features_df = _with_feature_vector(
        history.filter(col("index") == month_index(origin))
    )
    # Round because floating-point summation order during fitting is nondeterministic and can change the last digits.
    probability = F.round("prediction", 6).alias("miss_probability")
    return model.transform(features_df).select(
        *_REGION_KEY, "last_rate", "missed", probability
    )


def held_out_error(scores: DataFrame, history: DataFrame, origin: str) -> DataFrame:
    """Return one row with the Brier score (mean squared error) of the model and of a historical miss-rate baseline."""
    past_df = history.filter(col("index") <= month_index(origin))
    miss_rate = past_df.agg(avg(col("is_miss").cast("double"))).scalar()
    label = col("missed").cast("double")
    return scores.withColumn("past_share", miss_rate).agg(
        count(label).alias("held_out_rows"),
        avg((col("miss_probability") - label) ** 2).alias("model_error"),
        avg((col("past_share") - label) ** 2).alias("baseline_error"),
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_FEATURES)))
