"""Reference SQL that specifies the expected result of each query.

Each query's `<name>.sql` file is stored next to its code. The SQL targets DuckDB and is
deliberately naive, using range joins and unbounded windows, so that it verifies the Spark plan
independently instead of mirroring it. A `${other}` placeholder expands to `other.sql` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every SQL spec, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_spec_sql(name: str) -> str:
    """Load a spec with its dependencies inlined. The SQL runs on views of the source tables."""
    sql = spec_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_spec_sql(match[1])})", sql)
