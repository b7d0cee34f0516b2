import os

import pytest

from panelworks.operators.ordered import MIN_SLICE_ROWS_SETTING
from panelworks.session import build_session
from panelworks.workspace import Saved
from tests import messy_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On tables this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Disable checksum files, which would double the many small writes in these tests.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone; this one has a DST gap on 2024-03-10.
            "spark.sql.session.timeZone": "America/New_York",
            # Make small tables exercise the code path for groups that are too large for one task.
            MIN_SLICE_ROWS_SETTING: "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return messy_data.write(
        tmp_path_factory.mktemp("messy"), messy_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return messy_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_values = {}

    def override_config(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_config
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def saved_sizes(monkeypatch):
    """Record the row count of every intermediate result written during the test."""
    row_counts, original_init = [], Saved.__init__

    def spy_init(saved, *args):
        original_init(saved, *args)
        row_counts.append(saved.rows)

    monkeypatch.setattr(Saved, "__init__", spy_init)
    return row_counts
