"""Reference SQL definitions of job results.

A job whose result can be specified exactly has a ``sql/<job>.sql`` file in its package. The file defines the
expected output as unoptimized DuckDB SQL, and the tests validate the job against it. Within these files,
``${name}`` expands to the contents of another definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def definition(name: str) -> str:
    """Return a job's reference SQL with ``${name}`` placeholders expanded."""
    (sql_path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = re.sub(r"(?m)^--.*\n", "", sql_path.read_text(encoding="utf-8"))
    return re.sub(r"\$\{(\w+)\}", lambda match: definition(match[1]), sql)


def has_sql_definition(name: str) -> bool:
    """Return whether the job has reference SQL. Jobs with approximate or model-based results do not."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
