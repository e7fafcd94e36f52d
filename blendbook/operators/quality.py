"""Data quality checks for submission files, driven by configurable rules."""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    get,
    lit,
    map_from_entries,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from blendbook.functions.logic import all_of, is_true, map_lookup
from blendbook.operators.participants import ENTRY_KEY
from blendbook.sources import csv_text

# Maps "common" or an artifact kind to its expectations, keyed by check name.
Rules = Mapping[str, Mapping[str, Any]]

# Folder for each artifact kind: training ("process") writes models, scoring ("transform") writes predictions.
ARTIFACT_FOLDERS = {"process": "artifacts", "transform": "evaluation"}
MISSING_VALUES = ("NA", "NaN", "null")
COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    "<": operator.lt,
}


@dataclass(frozen=True)
class Check:
    """A check that validates a column against a rule's expectation.

    `subject` selects the column: the file count ('count'), each file's header fields ('header') or each data
    line's fields ('line'). A file without a header fails all 'header' and 'line' checks.
    """

    subject: Literal["count", "header", "line"]
    test: Callable[[Column, Any], Column]


def meets(number: Column, expectation: int | str) -> Column:
    """Check `number` against an exact value or a comparison string such as '>=1'."""
    match = re.fullmatch(
        rf"({'|'.join(COMPARISONS)})?\s*(\d+)", str(expectation).strip()
    )
    if not match:
        raise ValueError(
            f"Expected a number or a comparison like '>=1', not {expectation!r}."
        )
    return COMPARISONS[match[1] or "=="](number, int(match[2]))


def _fields_populated(
    fields: Column, positions: Sequence[int], blanks: Sequence[str] = ()
) -> Column:
    return all_of(~get(fields, position).isin("", *blanks) for position in positions)


CHECKS = {
    "artifact_count": Check("count", meets),
    "number_of_columns": Check(
        "header", lambda header, expected: meets(size(header), expected)
    ),
    "column_names": Check("header", lambda header, names: header == lit(list(names))),
    "column_not_empty": Check("line", _fields_populated),
    "column_not_null": Check(
        "line",
        lambda fields, positions: _fields_populated(fields, positions, MISSING_VALUES),
    ),
}


def _file_count(kind: str) -> Column:
    return count_if((col("kind") == kind) & (coalesce("line_no", lit(1)) == 1))


def _passes_check(kind: str, check: Check, expectation: Any) -> Column:
    """Build an aggregate expression over a user's lines that is true if all files of this kind pass."""
    if check.subject == "count":
        return is_true(check.test(_file_count(kind), expectation))
    if check.subject == "header":
        is_valid = check.test(col("header"), expectation)
    else:
        is_valid = col("line_no").isNull() | check.test(col("fields"), expectation)
    return (
        count_if((col("kind") == kind) & ~is_true(col("header").isNotNull() & is_valid))
        == 0
    )


def read_artifact_lines(objects: DataFrame) -> DataFrame:
    """Read the lines of all objects in the users' artifact folders, each with its file's `kind` and `header`.

    Only objects with exactly one dot in their name count as files. Other objects get a row with a null `kind`.
    """
    segments = split("object_name", "/")
    kind = map_lookup(
        segments[0], {folder: kind for kind, folder in ARTIFACT_FOLDERS.items()}
    )
    is_file = size(split("object_name", r"\.")) == 2
    files = objects.filter(
        col("object_name").rlike(f"^({'|'.join(ARTIFACT_FOLDERS.values())})/[^/]+/")
    ).select(
        col("bucket").alias("challenge"),
        segments[1].alias("user_id"),
        when(is_file, kind).alias("kind"),
        when(is_file, col("content")).alias("content"),
    )
    return csv_text.data_lines(files.withColumn("header", csv_text.header()))


def run_quality_checks(
    lines: DataFrame, rules: Rules, extra_checks: Mapping[str, Check] | None = None
) -> DataFrame:
    """Return the file counts and the sorted names of failed checks (`failed`), per challenge and user.

    Expects the output schema of `read_artifact_lines` and evaluates all rules in a single aggregation.
    """
    checks = {**CHECKS, **(extra_checks or {})}
    expectations = {
        (kind, name): expectation
        for kind in ARTIFACT_FOLDERS
        for name, expectation in {
            **rules.get("common", {}),
            **rules.get(kind, {}),
        }.items()
    }
    unknown = ({name for _, name in expectations} - set(checks)) | (
        set(rules) - {"common", *ARTIFACT_FOLDERS}
    )
    if unknown:
        raise ValueError(f"Unknown names in the quality rules: {sorted(unknown)}.")
    failures = [
        when(
            ~_passes_check(kind, checks[name], expectations[kind, name]),
            f"{kind}.{name}",
        )
        for kind, name in sorted(expectations)
    ]
    return lines.groupBy(*ENTRY_KEY).agg(
        _file_count("process").alias("n_models"),
        _file_count("transform").alias("n_files"),
        array_compact(array(*failures).cast("array<string>")).alias("failed"),
    )


def is_certified() -> Column:
    return size("failed") == 0


def build_certificates(check_results: DataFrame) -> DataFrame:
    """Build a certificate for each user who passed every check."""
    return check_results.filter(is_certified()).select(
        *ENTRY_KEY, is_certified().alias("certified")
    )


def build_issue_reports(check_results: DataFrame) -> DataFrame:
    """Build a report for each user with failures: one map per artifact kind from failed check names to false."""

    def build_failure_map(kind: str) -> Column:
        names = F.filter("failed", lambda name: name.startswith(f"{kind}."))
        entries = transform(
            names, lambda name: struct(substr(name, lit(len(kind) + 2)), lit(False))
        )
        return map_from_entries(entries).alias(kind)

    return check_results.filter(~is_certified()).select(
        *ENTRY_KEY, *map(build_failure_map, ARTIFACT_FOLDERS)
    )
