import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

#: The raw reports of the unit fixture, as text.  The rows are made up for the tests:
#: copies, padded labels, a missing production, unreadable and zero measures,
#: a null year, a Winter row and a yield at the 1000 limit.
UNIT_REPORTS = [
    ("North", "N1", "Rice", "1999", "Kharif", "10", "10", "1"),
    ("North", "N1", "Rice", "1999", "Kharif", "10", "10", "1"),
    ("North", "N1", "Rice", "1999", "Kharif  ", "10", "10", "1"),
    ("North", "N2", "Maize", "2000", "Kharif", "4", "12", "3"),
    ("North", "N2", "Wheat", "2000", "Rabi", "20", "10", "0.5"),
    ("South", "S1", "Cane", "2001", "Whole Year", "2", "20", "10"),
    ("South", "S1", "Rice", "2001", "Winter", "5", "10", "2"),
    ("South", "S2", "Melon", "2010", "Summer", "1", "12", "12"),
    ("South", "S2", "Maize", None, "Kharif", "2", "10", "5"),
    ("South", "S2", None, "2010", "Summer", "1", "1", "1"),
    ("North", "N1", "Rice", "2010", "Kharif", "3", None, "1"),
    ("North", "N1", "Rice", "2010", "Kharif", "abc", "5", "1"),
    ("North", "N1", "Rice", "2010", "Kharif", "0", "5", "1"),
    ("North", "N1", "Rice", "2010", "Kharif", "5", "0", "0"),
    ("South", "S1", "Palm", "2010", "Whole Year", "1", "1000", "1000"),
    ("South", "S1", "Palm", "2010", "Whole Year", "NaN", "5", "5"),
]
RAW_DDL = (
    "State string, District string, Crop string, Crop_Year string, Season string, "
    "Area string, Production string, Yield string"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cropscope-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def unit_reports(spark):
    return spark.createDataFrame(UNIT_REPORTS, RAW_DDL)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cropscope-test-")


def ordered(rows):
    """Rows in a total order that tolerates nulls, for comparing row multisets."""
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))
