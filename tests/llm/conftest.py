import os

import pytest

from curvecast.llm.queries import TOKENIZER
from curvecast.session import checkpoint
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return checkpoint(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture
def at_scale(configured, monkeypatch):
    """Force large-input code paths on small inputs: no broadcast joins, multiple tasks and many Arrow batches."""
    monkeypatch.setattr("curvecast.operators.skew.BROADCAST_BYTES", -1)
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
