"""Run parameters: the business date and the load time of a run."""

from __future__ import annotations

import datetime as dt


def run_date(as_of: dt.date | None = None) -> dt.date:
    """``as_of``, or today's date."""
    return as_of if as_of is not None else dt.date.today()


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """``at``, or now to the second; one value stamps every row of a run."""
    return at if at is not None else dt.datetime.now().replace(microsecond=0)
