import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="vitrine-test-ckpt-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vitrine-test-")


def interactions(spark, rows, with_offset=True):
    """Interaction rows (user, item, rating); log_offset follows the list order."""
    data = [(i, u, it, r) for i, (u, it, r) in enumerate(rows)]
    return spark.createDataFrame(data, "log_offset long, user_id long, item_id long, rating double")


# Ten interactions: users 1-3 rate items
# 10, 20, 30 with 1, 2, 3 and user 4 rates item 99 with 1.
TEN_ROWS = [(u, i, r) for u in (1, 2, 3) for i, r in ((10, 1.0), (20, 2.0), (30, 3.0))] + [(4, 99, 1.0)]
