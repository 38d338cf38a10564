"""Reference SQL of the queries, for comparing their results with those of another engine."""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL of one query; ``{{other}}`` in it stands for another query's rows."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda found: f"({reference_sql(found[1])}\n)", text)
