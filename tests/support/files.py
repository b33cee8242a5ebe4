"""Helpers for creating input files and injecting write failures."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest

from knotwork.sources.versions import Versions

STOP_MESSAGE = "stopped for the test"


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Inject and expect a failure after the n-th version is written but before it is committed."""
    original_publish = Versions.publish
    counter = itertools.count(1)

    @contextmanager
    def failing_publish(self: Versions, *args) -> Iterator[str]:
        with original_publish(self, *args) as version_dir:
            yield version_dir
            if next(counter) == number:
                raise RuntimeError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(Versions, "publish", failing_publish)
        yield
