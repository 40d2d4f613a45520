"""Jobs: each public function takes ``(spark, root)`` and returns a DataFrame.

Some jobs ship a reference SQL text (``<job>.sql`` beside this module) that
states their result over the same tables in plain SQL, for DuckDB; the tests
compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
