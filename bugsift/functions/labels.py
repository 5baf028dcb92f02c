"""Column expressions for labels, issue keys and projects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_LABEL = "BUG"
NEGATIVE_LABEL = "NUG"

# Hand labels a reviewer may give an old issue.
HAND_LABELS = (
    "BUG", "RFE", "IMPROVEMENT", "DOCUMENTATION", "REFACTORING", "BUILD_SYSTEM",
    "CLEANUP", "TEST", "TASK", "OTHER", "SPEC", "DESIGN_DEFECT", "BACKPORT",
    "UNKNOWN",
)

# Verdicts allowed on newly labelled reports.
VERDICTS = (POSITIVE_LABEL, NEGATIVE_LABEL)

# An issue key: upper-case letters, '-', a positive integer without leading 0.
ISSUE_KEY_PATTERN = r"^[A-Z]+-[1-9][0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize(c: Column | str, positive: str = POSITIVE_LABEL,
             negative: str = NEGATIVE_LABEL) -> Column:
    """Exact, case-sensitive ``positive`` stays; all else, null too, is ``negative``."""
    c = _col(c)
    return F.when(c == positive, F.lit(positive)).otherwise(F.lit(negative))


def encode(c: Column | str, positive: str = POSITIVE_LABEL) -> Column:
    """1 for exactly ``positive``, else 0, null included."""
    return _col(c).eqNullSafe(F.lit(positive)).cast("int")


def project_of(key: Column | str) -> Column:
    """Text before the key's first '-', or the whole key without one."""
    key = _col(key)
    return F.when(F.instr(key, "-") > 0, F.substring_index(key, "-", 1)).otherwise(key)


def is_valid_key(key: Column | str) -> Column:
    return F.coalesce(_col(key).rlike(ISSUE_KEY_PATTERN), F.lit(False))
