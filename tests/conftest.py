import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Python workers
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from reelrules.session import build_session
    # Tests run in local mode, where a private checkpoint folder is fine.
    checkpoints = tempfile.mkdtemp(prefix="reelrules-tests-")
    session = build_session("local[4]", "reelrules-tests", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    yield session
    session.stop()
