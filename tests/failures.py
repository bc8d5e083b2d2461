"""Fault injection: fail a job at each of its commit points."""

from collections.abc import Callable
from pathlib import Path
from typing import Any

from editpulse.sources.files import FileSystem

_FAILURE_MESSAGE = "the test stopped the job here"
_MAX_ATTEMPTS = 30

_original_publish = FileSystem.publish
_failure_points_by_folder: dict[Path, set[Path]] = {}


def publish_and_stop(files: FileSystem, draft: str, path: str) -> None:
    """Replace ``FileSystem.publish`` in all tests: publish, then fail once per watched directory."""
    _original_publish(files, draft, path)
    target_dir = Path(path).parent
    for folder in Path(path).parents:
        failure_points = _failure_points_by_folder.get(folder)
        if failure_points is not None and target_dir not in failure_points:
            failure_points.add(target_dir)
            raise RuntimeError(_FAILURE_MESSAGE)


def despite_stops(folder: Path, job: Callable[[], Any]) -> Any:
    """Retry ``job`` until it succeeds despite injected failures.

    A failure is injected after the first publish to each directory under ``folder``.
    """
    failure_points = _failure_points_by_folder[folder] = set()
    try:
        for _ in range(_MAX_ATTEMPTS):
            try:
                result = job()
            except Exception as error:
                if _FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert failure_points, "the job was never stopped"
                return result
    finally:
        del _failure_points_by_folder[folder]
    raise AssertionError("the job never came to its end")
