import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from casemill.plans.gold.acceptance import TrustedGold, publish_gold
from casemill.plans.gold.star import Sources
from casemill.schemas import ELIGIBILITY_STAGED, TIMELINESS_STAGED
from casemill.session import build_session
from casemill.vocabulary import COUNTY_REGIONS
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    make_caseload_row,
    county_list,
    make_df,
    make_processing_month,
    make_processing_row,
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Tests run thousands of tiny queries, which do not benefit from the optimizing JIT compiler or file checksums.
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def sources(spark) -> Sources:
    """Return one month of data for two agencies: agency 1 is incomplete and does not reconcile; agency 2 is valid."""
    county_rows = [
        (2, f"County {region}", f"0{region}", region) for region in COUNTY_REGIONS
    ]
    caseload_rows = [
        make_caseload_row(agency_id=2, county_name=name) for _, name, *_ in county_rows
    ]
    return Sources(
        make_df(
            spark,
            ELIGIBILITY_STAGED,
            [make_caseload_row(eligible_5_17_count=None), *caseload_rows],
        ),
        make_df(
            spark,
            TIMELINESS_STAGED,
            [make_processing_row(), *make_processing_month(agency_id=2)],
        ),
        county_list(spark, (1, "Ash", "001", "01"), *county_rows),
    )


@pytest.fixture(scope="session")
def gold_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("gold"))


@pytest.fixture(scope="session")
def gold(sources, gold_dir) -> TrustedGold:
    return publish_gold(sources, gold_dir)
