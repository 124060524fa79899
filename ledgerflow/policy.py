"""Business constants of the collections department, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Fixed rules the reports apply.

    active_status: customer status code of an active customer.
    dollar_code / dollar_rate: currency code converted at a fixed rate.
    overdue_limit: more overdue fee lines than this zero the recurring fee.
    recent_note_count: how many dated note entries a report shows.
    bonus_keyword: remark text that marks a one-off charge as a bonus.
    general_team: name of the pseudo-team left out of the scorecard.
    reported_kinds: agreement kinds the scorecard splits collections by,
        in column order (success, consulting, project).
    target_slots: the numbered target columns of the monthly target table.
    note_date_pattern: a date mark that starts a note log entry.
    """

    active_status: int = 2
    dollar_code: str = "USD"
    dollar_rate: int = 4
    overdue_limit: int = 3
    recent_note_count: int = 3
    bonus_keyword: str = "bonus"
    general_team: str = "general"
    reported_kinds: tuple[str, ...] = ("success", "consulting", "project")
    target_slots: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 10)
    note_date_pattern: str = r"\d{2}[/-]\d{2}[/-]\d{2,4}"


DEFAULT_POLICY = Policy()
