import datetime
import itertools
import os

import pytest

from supplylint.catalog import SHEETS
from supplylint.session import local_session
from supplylint.sources.tables import sheet_schema, table_schema


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="supplylint-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture
def landed(spark, tmp_path):
    """Write a data folder: ``files`` lists (submission, tab, sheet, rows of cells by name)
    and, optionally, headers; sender and upload day follow the submission's name ``sender/day``."""
    number = itertools.count()

    def write(files, picklists=(), folder=None):
        folder = folder or str(tmp_path / f"landed{next(number)}")
        log, sheets = [], {s: [] for s in SHEETS}
        for file_id, (submission, tab, sheet, rows, *headers) in enumerate(files, 1):
            sender, _, day = submission.partition("/")
            at = datetime.datetime(2026, 1, int(day or 1), tzinfo=datetime.timezone.utc)
            log.append((file_id, submission, sender, None, tab, file_id, headers[0] if headers else [], at, at))
            names = sheet_schema(sheet).names[2:]
            sheets[sheet] += [(file_id, n, *(row.get(c) for c in names)) for n, row in enumerate(rows, 2)]
        spark.createDataFrame(log, table_schema("landed_files")).write.parquet(f"{folder}/landed_files.parquet")
        spark.createDataFrame(list(picklists), table_schema("picklists")).write.parquet(f"{folder}/picklists.parquet")
        for sheet, rows in sheets.items():
            spark.createDataFrame(rows, sheet_schema(sheet)).coalesce(2).write.parquet(f"{folder}/{sheet}.parquet")
        return folder

    return write
