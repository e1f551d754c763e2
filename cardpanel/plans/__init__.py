"""Ready-made jobs over a folder of the credit tables.

Each public function takes ``(spark, data_dir)`` (plus keyword parameters),
reads the tables it needs from ``<data_dir>/<table>.parquet`` and returns a
lazy DataFrame.  Beside some modules lies a ``.sql`` file stating the same
result in portable SQL; the tests run it on DuckDB as an independent check.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the portable SQL statement ``<name>.sql`` shipped beside the jobs.

    A statement may embed another one as ``{{other}}``; it is inlined as a
    parenthesised subquery.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = reference_sql(text[start + 2:end].strip())
        text = text[:start] + "(\n" + _strip_comments(inner) + "\n)" + text[end + 2:]
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
