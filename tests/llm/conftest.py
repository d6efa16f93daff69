import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
