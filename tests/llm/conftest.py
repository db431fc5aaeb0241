import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(small) -> dict[int, str]:
    """Document texts from the small sample dataset, keyed by `doc_id`."""
    return dict(
        zip(
            *pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def large() -> str:
    """Path to sample tables with several hundred toxic documents, so the training set covers most toxic terms."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
