"""Model jobs. Each writes and logs its holdout error for the months after `origin` that have actuals."""

import logging

from pyspark.sql import DataFrame, SparkSession

from casemill.plans.models import forecast, risk
from casemill.session import resolve_output_dir
from casemill.sources.store import materialize, write_report
from casemill.sources.tables import read_table

log = logging.getLogger(__name__)


def caseload_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origin: str = "2024-09",
) -> DataFrame:
    """Forecast three months of cases per county, alongside the recent-average baseline used by monitoring."""
    forecasts = materialize(
        forecast.forecast_cases(
            read_table(spark, data_dir, "eligibility_staged"), origin
        )
    )
    _report(
        forecast.compute_holdout_error(forecasts),
        f"{resolve_output_dir(spark, out_dir)}/forecast_error",
    )
    return forecasts


def benchmark_miss_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origin: str = "2024-11",
) -> DataFrame:
    """Train and save the risk model, and score each region's next month with the saved model."""
    out_dir = resolve_output_dir(spark, out_dir)
    history = materialize(
        risk.build_region_month_features(
            read_table(spark, data_dir, "timeliness_staged")
        )
    )
    risk.train(history, origin, f"{out_dir}/risk_model")
    scores = risk.score(
        history, origin, risk.load_model(spark, f"{out_dir}/risk_model")
    )
    _report(risk.held_out_error(scores, history, origin), f"{out_dir}/risk_error")
    return scores


def _report(metrics: DataFrame, path: str) -> None:
    log.info(
        "Held-out error, stored at %s: %s",
        path,
        write_report(metrics, path).first().asDict(),
    )
