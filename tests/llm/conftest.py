import pytest

from tests.llm.support import documents, edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return edge_case_rows()


@pytest.fixture(scope="session")
def odd_documents(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    documents(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def corpus_dir(recordings):
    return str(recordings / "sf0.01")
