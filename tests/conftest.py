import contextlib
import functools
import os

import pytest

from curvecast.plans.catalog import ANALYSES
from curvecast.session import build_session
from curvecast.sinks.tables import VersionedOutput
from tests.compare import rows_of
from tests.market import write_edge_case_market


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Test runs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which covers about 100 tickers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def quirky_dir(tmp_path_factory):
    """Write a small edge-case dataset and return its directory."""
    output_dir = tmp_path_factory.mktemp("quirky")
    write_edge_case_market(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "quirky_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run(spark):
    """Return a function that runs a named analysis on a data directory and caches the rows for the test session."""
    return functools.cache(
        lambda name, input_dir: rows_of(ANALYSES[name](spark, input_dir))
    )


@pytest.fixture
def configured(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stopping(monkeypatch):
    """Provide a context manager that injects a failure just before a job commits to the named output."""

    @contextlib.contextmanager
    def fail_before_commit(name: str):
        original_commit = VersionedOutput._commit

        def commit_or_fail(output, **changes):
            if output.path.endswith(f"/{name}"):
                raise RuntimeError("stopped for the test")
            original_commit(output, **changes)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(VersionedOutput, "_commit", commit_or_fail)
            yield

    return fail_before_commit
