"""Tell a folder that does not exist yet from any other fault of a read."""

from __future__ import annotations

from pyspark.errors import AnalysisException


def require_missing(problem: AnalysisException) -> None:
    """Raise the fault again unless it says that the path was not found."""
    if problem.getCondition() != "PATH_NOT_FOUND":
        raise problem
