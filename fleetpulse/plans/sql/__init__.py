"""DuckDB SQL stating what several jobs return, used to test the Spark jobs.

Each ``<job>.sql`` file holds the final SELECT of one job (optionally
preceded by ``, name AS (...)`` definitions); ``query(job)`` prefixes the
shared definitions of ``_shared.sql``. The SQL runs over the input tables
registered as views under their names.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def query(job: str) -> str:
    shared = (_HERE / "_shared.sql").read_text(encoding="utf-8")
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    body = (_HERE / f"{job}.sql").read_text(encoding="utf-8").strip()
    return f"WITH {shared}\n{body}"
