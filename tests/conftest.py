import os

import pytest

from gaugebook.session import local_session
from tests.builders import read_stored_rows
from tests.sessions import large_table_config, configured


@pytest.fixture(scope="session")
def spark():
    config = {
        # Retry failed tasks once to mimic cluster behaviour.
        "spark.master": "local[4,2]",
        # A half-hour offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "ERROR",
    }
    session = local_session(4, config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the data directory for testing the named queries. Set ``TEST_DATA_FOLDER`` to override the dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_FOLDER", "sf0.01")
    )


@pytest.fixture(scope="session")
def stored_questions(data_dir):
    return [
        row
        for row in read_stored_rows(data_dir, "user_questions")
        if (row["question"] or "").strip() and row["embedding"]
    ]


@pytest.fixture(params=["small", "large"])
def both_routes(spark, request):
    """Run a test against both the small-table and large-table code paths."""
    with configured(
        spark, large_table_config(group_rows=20) if request.param == "large" else {}
    ):
        yield
