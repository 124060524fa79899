"""Note logs: text fields holding dated entries one after another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.policy import DEFAULT_POLICY, Policy


def split_note_log(notes: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Cut a log into entries, each from one date mark up to the next.

    A date mark is any date-shaped text, even mid-sentence; text before the
    first mark is dropped. A NULL, empty or mark-free log gives an empty array.
    """
    mark = policy.note_date_pattern
    entries = F.regexp_extract_all(notes, F.lit(f"(?s)({mark}.*?)(?={mark}|\\z)"), 1)
    return F.coalesce(entries, F.array().cast("array<string>"))


def recent_notes(entries: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The last entries of a split log joined in text order; '' when none."""
    n = policy.recent_note_count
    start = F.greatest(F.size(entries) - F.lit(n - 1), F.lit(1))
    return F.array_join(F.slice(entries, start, F.lit(n)), "")


def note_line(day: Column, author: Column, comment: Column) -> Column:
    """One appended log line: '\\n' dd/MM/yyyy ' - ' author ' : ' comment.

    NULL when there is no comment; a NULL author counts as ''.
    """
    return F.when(
        comment.isNotNull(),
        F.concat(
            F.lit("\n"),
            F.date_format(day, "dd/MM/yyyy"),
            F.lit(" - "),
            F.coalesce(author, F.lit("")),
            F.lit(" : "),
            comment,
        ),
    )


def appended_lines(day: Column, worker: Column, worker_comment: Column, manager: Column, manager_comment: Column) -> Column:
    """What one returned tracker row adds to a log: worker's line, then manager's."""
    return F.concat_ws("", note_line(day, worker, worker_comment), note_line(day, manager, manager_comment))
