"""The physical plan of a DataFrame as text."""

from __future__ import annotations

import contextlib
import io


def plan_text(df) -> str:
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain()
    return shown.getvalue()
