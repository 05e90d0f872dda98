"""Row predicates of the sync: channel prefix, change detection and key forms."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sync status labels written by the dispatcher and the worker.
ERROR = "ERROR"
IN_PROGRESS = "IN_PROGRESS"
COMPLETE = "COMPLETE"
SYNC_LABELS = (ERROR, IN_PROGRESS, COMPLETE)

# Statuses that are always due again: failed sends and sends still in flight.
RETRY_STATUSES = (ERROR, IN_PROGRESS)

# Canonical text form of a UUID key: lower-case 8-4-4-4-12 hex, nothing around it.
# \A and \z anchor the whole value; Java's $ would also accept a trailing newline.
UUID_LOWER = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
UUID_ANY_CASE = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: datetime | str) -> Column:
    """A zone-less timestamp literal (the case tables store zone-less times)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def like_pattern(prefix: str) -> str:
    """``prefix%`` as a LIKE pattern with SQL's wildcard rules.

    ``%`` and ``_`` in the prefix stay wildcards; a backslash makes the next character
    literal. Spark rejects a backslash before an ordinary character, where it means the
    character itself, so that backslash is dropped.
    """
    def unescape(match: re.Match) -> str:
        escaped = match.group(1)
        return match.group(0) if escaped in "%_\\" else escaped
    return re.sub(r"\\(.)", unescape, prefix, flags=re.DOTALL) + "%"


def prefix_match(col: str | Column, prefix: str) -> Column:
    """Case-sensitive ``col LIKE prefix%``; reaches Parquet as a starts-with filter."""
    return c(col).like(like_pattern(prefix))


def sync_due(last_run_date: str | Column = "last_run_date",
             updated_at: str | Column = "updated_at",
             last_run_status: str | Column = "last_run_status",
             retry_statuses: tuple[str, ...] = RETRY_STATUSES) -> Column:
    """Change detection: never sent, edited since the last send, failed or in flight.

    Never null: a row whose tests are all unknown is not due. Status labels compare
    exactly, so 'FAILED' or 'complete' count only through the date tests.
    """
    due = (c(last_run_date).isNull()
           | (c(last_run_date) < c(updated_at))
           | c(last_run_status).isin(*retry_statuses))
    return F.coalesce(due, F.lit(False))


def is_canonical_uuid(col: str | Column) -> Column:
    """Lower-case 8-4-4-4-12 hex text. Null for null input."""
    return c(col).rlike(UUID_LOWER)


def is_uuid_any_case(col: str | Column) -> Column:
    return c(col).rlike(UUID_ANY_CASE)


def uuid_key(col: str | Column) -> Column:
    """The value lower-cased when it is a UUID in either case, else null.

    Surrounding blanks make a value malformed: the database would reject it as a UUID.
    """
    return F.when(is_uuid_any_case(col), F.lower(c(col)))


def success_code(http_status: str | Column) -> Column:
    """A 2xx answer from the receiver; null and every other code are failures."""
    return F.coalesce(c(http_status).between(200, 299), F.lit(False))
