from itertools import count

import pytest

from goingconcern.streaming.batches import read_inbox
from tests.made_up_tables import write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a source table's inbox and returns the inbox stream."""
    file_counter = count()

    def write_to_inbox(table, rows):
        staging_path = tmp_path / table / "_unfinished"
        write_rows(staging_path, table, rows)
        staging_path.rename(staging_path.with_name(f"{next(file_counter)}.parquet"))
        return read_inbox(spark, str(tmp_path / table), table)

    return write_to_inbox
