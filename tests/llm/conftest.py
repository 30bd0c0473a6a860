import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dockpulse.sources.tables import table_path
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd-corpus") / "documents")
    with_conflicting_columns(documents(spark, make_edge_case_rows())).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def stored_docs(medium_tables) -> list[dict]:
    return pq.read_table(table_path(medium_tables, "documents")).to_pylist()
