"""Helpers for looking up jobs and comparing their output rows and files."""

from __future__ import annotations

import importlib
import pkgutil
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from shelfpress import plans, streaming


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order and float rounding."""

    def count_rows(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(
                (name, f"{value:.9g}" if isinstance(value, float) else value)
                for name, value in row.items()
            )
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


@cache
def job_named(name: str) -> Callable[..., DataFrame]:
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            job = getattr(importlib.import_module(module_info.name), name, None)
            if getattr(job, "__module__", None) == module_info.name:
                return job
    raise LookupError(name)


def get_jobs(names: str) -> list[Callable[..., DataFrame]]:
    return [job_named(name) for name in names.split()]


def read_files(directory: Path, pattern: str = "*") -> dict[str, bytes]:
    files = (path for path in sorted(directory.rglob(pattern)) if path.is_file())
    return {path.relative_to(directory).as_posix(): path.read_bytes() for path in files}


class Stopped(Exception):
    """Raised to simulate a node failure."""


def stop(*_, **__):
    raise Stopped
