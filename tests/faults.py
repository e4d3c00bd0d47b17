"""Fault injection that fails a job after its rows are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from quotelake.sources.tables import Table, TableSpec


@contextmanager
def stopped_before_changing(spec: TableSpec) -> Iterator[None]:
    """Inject a failure just before a commit to the given table and assert that the job raises it."""
    original_commit = Table._go_live

    def fail_or_commit(table, *args):
        if table.spec is spec:
            raise RuntimeError("stopped by the test")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_go_live", fail_or_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
