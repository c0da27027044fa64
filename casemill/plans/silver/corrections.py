"""Audit the manually maintained county name corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemill.functions.logic import first_matching_label
from casemill.functions.text import match_key
from casemill.operators.chains import resolve_chains
from casemill.operators.joins import flag_matches
from casemill.plans.counties import COUNTY, filter_named_counties


def trace_correction_chains(corrections: DataFrame, counties: DataFrame) -> DataFrame:
    """Resolve each defect correction transitively to its final name.

    Cleaning applies corrections only once, so a chain with more than one hop leaves an incorrect name.
    `outcome` is RESOLVED if the chain ends at a listed county, DEAD_END at any other name, or CYCLE.
    """
    edges = corrections.filter(col("kind") == "defect").select(
        "agency_id", col("from_name").alias("node"), col("to_name").alias("target")
    )
    resolved_chains = resolve_chains(edges, ["agency_id"]).withColumn(
        "county_match", match_key("end")
    )
    outcome_conditions = {"CYCLE": col("end").isNull(), "RESOLVED": col("is_listed")}
    return flag_matches(
        resolved_chains, filter_named_counties(counties), COUNTY, "is_listed"
    ).select(
        "agency_id",
        col("node").alias("from_name"),
        col("end").alias("final_name"),
        "hops",
        first_matching_label(outcome_conditions, otherwise="DEAD_END").alias("outcome"),
    )
