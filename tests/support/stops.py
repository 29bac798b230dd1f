"""Fault injection helpers that simulate a node failure at a given step or corrupt given files."""

import os
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(target, attribute, *, after=False, when=lambda *args: True):
    """Inject a failure before or ``after`` a function runs, and expect the block to raise it."""
    original = getattr(target, attribute)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(target, attribute, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def corrupt_files(paths):
    """Zero out files, preserving size and timestamps, so that a job fails if it reads one."""
    for path in paths:
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
