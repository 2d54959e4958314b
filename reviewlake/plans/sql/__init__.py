"""Reference SQL for queries whose result SQL can state, for DuckDB over the
feeds registered as views under their own names.  Tests compare each job
with its SQL."""

from pathlib import Path

_HERE = Path(__file__).parent

ORACLES = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
