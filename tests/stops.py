"""Fault injection helpers that simulate task failures and job failures just before a commit."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.sources.folders import Folder

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Wrap ``df`` so that any task that processes a row matching ``condition`` fails."""
    return df.filter(
        F.when(
            F.expr(condition), F.raise_error(F.lit(_INJECTED_FAILURE_MESSAGE))
        ).isNull()
    )


def raises_injected_failure() -> AbstractContextManager:
    return pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE)


@contextmanager
def stopped_before_commit_of(path_part: str) -> Iterator[None]:
    """Inject a failure between write and commit on matching paths, and expect the block to raise."""
    original_create_file = Folder.create_file

    def fail_on_commit(folder: Folder, name: str, text: str = "") -> None:
        if path_part in folder.path and name == "_COMMITTED":
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        original_create_file(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, raises_injected_failure():
        patch.setattr(Folder, "create_file", fail_on_commit)
        yield
