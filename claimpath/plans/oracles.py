"""DuckDB statements that state what a job returns, kept beside the job code.

Each ``.sql`` file next to an operator module is named for the job it
checks and reads the tables as views named after them.  Reports over the
journey name it as ``{nbrx_journey}``; the journey statement is put in its
place as a subquery.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("claimpath.operators",)
JOURNEY_TOKEN = "{nbrx_journey}"


def oracle_sql() -> dict[str, str]:
    raw = {}
    for pkg in SQL_PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                raw[f.name[:-4]] = f.read_text()
    journey = raw["nbrx_journey"]
    raw["patient_journey"] = journey
    return {name: sql.replace(JOURNEY_TOKEN, f"(\n{journey}\n)")
            for name, sql in sorted(raw.items())}
