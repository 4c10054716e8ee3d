import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tickvault.session import build_session

    work = str(tmp_path_factory.mktemp("work"))
    s = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra={"spark.tickvault.workDir": work, "spark.checkpoint.dir": work,
               "spark.hadoop.fs.viewfs.mounttable.store.link./shared": f"file://{work}", "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")
