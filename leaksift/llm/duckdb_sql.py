"""What some of the corpus jobs return, stated a second time in plain DuckDB SQL. The tests compare the two."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

TEXTS_WITHOUT_BOILERPLATE = (_SQL_DIR / "texts_without_boilerplate.sql").read_text()
CONTAMINATION_REPORT = (_SQL_DIR / "contamination_report.sql").read_text()
