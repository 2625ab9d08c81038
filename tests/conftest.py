import json
import os
from pathlib import Path
from typing import NamedTuple

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.store import Store
from tests.deliveries import generate_edge_case_tables, write_delivery


class QueryMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def compiling_spark(event_folder):
    """A Spark session with codegen enabled, as in production."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{plan_event}"
            for plan_event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(compiling_spark):
    """A Spark session with codegen disabled, since it costs more than it saves on tiny inputs."""
    session = compiling_spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A sample delivery of about 40 companies."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A sample delivery of about 400 companies."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_delivery(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a function that writes a new delivery folder. Omitted tables are written empty."""
    return lambda **tables: write_delivery(
        tmp_path_factory.mktemp("delivery"), **tables
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def cost(spark, event_folder):
    """Return a function that runs a job and sums its rows read and shuffled from the event log."""
    (log_path,) = event_folder.glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def measure(job) -> QueryMetrics:
        listener_bus.waitUntilEmpty()
        with log_path.open("rb") as log_file:
            log_file.seek(0, os.SEEK_END)
            job()
            listener_bus.waitUntilEmpty()
            task_end_events = [
                line
                for line in log_file
                if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            ]
        task_metrics = [
            metrics
            for line in task_end_events
            if (metrics := json.loads(line).get("Task Metrics"))
        ]
        return QueryMetrics(
            sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
            sum(
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                for metrics in task_metrics
            ),
        )

    return measure


@pytest.fixture
def all_plans(spark, small_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a query as one string.

    Intermediate checkpoints and writes are included. Automatic broadcast joins are disabled.
    """
    session = spark.newSession()
    df_class = type(spark.range(0))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def print_plan(df):
        df.explain("formatted")
        return df

    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(print_plan(df)))
    )

    def capture_plans(query) -> str:
        print_plan(query(session, small_dir))
        return capsys.readouterr().out

    return capture_plans
