import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from platewise import Chain, Warehouse
from platewise.session import start_session
from platewise.sources.files import HadoopDirectory
from tests.awkward import generate_edge_case_tables
from tests.building import write_chain


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "platewise-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Fail instead of running an implicit cross join when a join condition is optimized away.
            "spark.sql.crossJoin.enabled": "false",
            # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_chain(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def ahead():
    """Submit calls to a thread pool. A single small query leaves most cores idle, so several run concurrently."""
    with ThreadPoolExecutor(5) as pool:
        yield pool.submit
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def chain_of(spark, tmp_path_factory):
    """Return a factory that builds a Chain from each table's rows."""
    return lambda **tables: Chain.open(
        spark, write_chain(tmp_path_factory.mktemp("chain"), **tables)
    )


@pytest.fixture
def warehouse_of(spark, chain_of, tmp_path_factory):
    """Return a factory that builds an empty Warehouse backed by a Chain of the given rows."""
    return lambda **tables: Warehouse(
        spark, tmp_path_factory.mktemp("warehouse"), chain_of(**tables)
    )


@pytest.fixture
def tallied(spark):
    """Instrument a single-file DataFrame and return it with an accumulator that counts its scans."""

    def with_scan_counter(df):
        scan_counter = spark.sparkContext.accumulator(0)

        def record_scan(batches):
            scan_counter.add(1)
            yield from batches

        return df.mapInArrow(record_scan, df.schema), scan_counter

    return with_scan_counter


@pytest.fixture
def passes_over(tallied):
    """Start counting scans of the given warehouse base tables. The returned callable reports counts by table."""

    def track_scans(warehouse: Warehouse, *table_names: str):
        tracked = {name: tallied(warehouse.base.table(name)) for name in table_names}
        warehouse.base = warehouse.base.with_tables(
            **{name: df for name, (df, _) in tracked.items()}
        )
        return lambda: {
            name: scan_counter.value for name, (_, scan_counter) in tracked.items()
        }

    return track_scans


@pytest.fixture
def stop_before_release(monkeypatch):
    """Return a context manager that allows ``after`` releases, then fails the job just before it publishes."""
    create_text = HadoopDirectory.create_text

    @contextmanager
    def inject_failure(after: int = 0):
        attempts = count()

        def create_or_fail(*args):
            if next(attempts) >= after:
                raise OSError("stopped for the test")
            create_text(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(HadoopDirectory, "create_text", create_or_fail)
            yield

    return inject_failure


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
