"""Reference SQL of queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is a DuckDB query over the
landed tables registered as views under their table names. The tests run
it and compare its rows with the Spark job of the same name. ``@<query>``
in a file stands for another query's rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to its SQL text, one entry per ``.sql`` file."""
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"@(\w+)", lambda other: f"({whole(other[1])})", texts[name])

    return {name: whole(name) for name in texts}
