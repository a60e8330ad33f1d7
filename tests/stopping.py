"""Simulate a job failure after a version is written but before it is marked complete."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ebbline.sources import folders


@contextmanager
def stopped_before_completing(folder_end: str) -> Iterator[None]:
    original_mark_complete = folders.mark_complete

    def fail_or_mark_complete(spark, folder):
        if folder.endswith(folder_end):
            raise RuntimeError("stopped on purpose")
        original_mark_complete(spark, folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(folders, "mark_complete", fail_or_mark_complete)
        yield
