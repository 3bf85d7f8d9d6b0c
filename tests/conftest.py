import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, data_folder, settings


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["small plan", "large plan"])
def either_plan(request, spark):
    """Run a test once with the default limits and once with the large-scale config."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "large plan" else {}):
        yield


@pytest.fixture
def written_vectors(spark, monkeypatch) -> list[str]:
    """Record the paths of all vector tables written during the test."""
    paths = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_parquet(writer, path, **options)
        if {"features", "packed"} & set(writer._df.columns):
            paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return paths


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)
