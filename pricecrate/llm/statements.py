"""DuckDB reference queries for the reports that SQL can express, used to cross-check results on a second engine."""

from importlib.resources import files

_SQL_DIR = files("pricecrate.llm") / "sql"

REPEATED_LINES_SQL = (_SQL_DIR / "repeated_lines.sql").read_text(encoding="utf-8")
CONTAMINATION_SQL = (_SQL_DIR / "contamination.sql").read_text(encoding="utf-8")
