"""Named file configurations: globs over a survey's delivered files.

A configuration names one or more file globs relative to the survey root
(``*`` matches any run of characters except ``/``).  Selecting a
configuration is a filter on ``source_file``; against a cell-partitioned
file layout the same globs select folders.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyjoin.sources.tables import read_table


def glob_to_regex(glob: str) -> str:
    """Anchored regular expression for a file glob: ``*`` and ``?`` never cross ``/``."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matches_any_glob(column: str, patterns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col(column).rlike(glob_to_regex(p))
    return cond


def config_patterns(spark: SparkSession, folder: str, config_name: str, *, survey: str | None = None,
                    split: str | None = None, with_survey: bool = False):
    """File globs of a named configuration (at most a handful of rows, read on the driver).

    Raises ``ValueError`` for an unknown name, a split it does not have, or a
    configuration that names no files.
    """
    configs = read_table(spark, folder, "survey_configs").where(F.col("config_name") == config_name)
    if split is not None:
        configs = configs.where(F.col("split") == split)
    if survey is not None:
        configs = configs.where(F.col("survey") == survey)
    rows = configs.select("survey", "pattern").collect()
    if not rows:
        raise ValueError(f"unknown configuration {config_name!r}" + (f" with split {split!r}" if split else ""))
    patterns = sorted({r["pattern"] for r in rows if r["pattern"] is not None})
    if not patterns:
        raise ValueError(f"configuration {config_name!r} names no files")
    surveys = {r["survey"] for r in rows}
    if len(surveys) != 1:
        raise ValueError(f"configuration {config_name!r} spans several surveys: {sorted(surveys)}")
    return (surveys.pop(), patterns) if with_survey else patterns
