"""Reference implementations of the jobs in DuckDB SQL, using the source tables and default parameters.

The queries favour clarity over performance: they cross join users with requests and process logs
row by row. They document the expected results, and the tests compare the Spark jobs against them.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent
_STREAMING_SQL_DIR = FOLDER.parents[1] / "streaming"


def load_statement(name: str, folder: Path = FOLDER) -> str:
    """Load `<name>.sql`, recursively expanding each `${other}` placeholder to the bundled statement of that name."""
    path = folder / f"{name}.sql"
    template = (path if path.exists() else _STREAMING_SQL_DIR / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), template)
