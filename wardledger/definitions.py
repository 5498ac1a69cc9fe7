"""Reference SQL definitions: plain DuckDB queries that specify each job's output independently of Spark.

Each `<name>.sql` file is stored next to the code it describes and reads the extract tables as views. A
`-- uses: a, b` directive includes other files as CTEs, and `$blank` expands to the Unicode whitespace characters.
"""

import re
from pathlib import Path

from wardledger.functions.text import WHITESPACE

_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITESPACE) + ")"
)


class SqlDefinitions:
    """Registry of the `.sql` files in this package and any extra directories, keyed by file stem."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            path.stem: path.read_text()
            for directory in search_dirs
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query for the named definition, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in dict.fromkeys(self._in_order(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}".replace("$blank", _WHITESPACE_SQL)

    def _in_order(self, name: str) -> list[str]:
        dependencies = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)", self._texts[name], re.MULTILINE)),
        )
        return [
            *(cte for dependency in dependencies for cte in self._in_order(dependency)),
            name,
        ]
