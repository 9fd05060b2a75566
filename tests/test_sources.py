"""Test that rows round-trip through CSV and JDBC, and that scratch paths use shared storage."""

import random
import uuid
from dataclasses import replace
from types import SimpleNamespace

import pytest

from dispense_recon import SourceTables
from dispense_recon.cli import main
from dispense_recon.jobs.quarantine import REJECTED_TENANTS
from dispense_recon.jobs.roster import load_roster
from dispense_recon.jobs.run_tables import FINISHED_RUNS
from dispense_recon.sources.roster_file import read_roster_file, write_roster_file
from dispense_recon.sources.schemas import DATABASE_TABLES, MASTER_TABLES
from dispense_recon.sources.workspace import Folder, new_scratch_path
from tests.building import tenant, write_source
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize("name", ["out*", "out?", "out[12]", "out{1,2}"])
def test_folder_with_glob_characters_deletes_only_its_own_placeholder(
    spark, tmp_path, name
):
    own_file, other_file = (
        tmp_path / folder / "day=1" / "part-0" for folder in (name, "out1")
    )
    for file in (own_file, other_file):
        file.parent.mkdir(parents=True)
        file.touch()
    Folder(spark, str(tmp_path / name)).take_back_placeholder("day=1")
    assert other_file.exists() and not own_file.exists()


def test_arbitrary_text_round_trips_through_roster_file(spark, tmp_path):
    # Random strings built from characters that have special meaning in CSV.
    rng = random.Random(4)
    characters = [*",\"'\\ \t\r\n#;aç", "\x00", "\ufeff", "\u2028", "\U0001f9e4"]
    texts = ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(3000)]
    texts += [None, "null", "\\N", "x" * 100_000]
    rows = [
        tenant(n, text, tenant_name=text, inactive=None) for n, text in enumerate(texts)
    ]
    tenants_df = SourceTables(spark, write_source(tmp_path, tenants=rows))["tenants"]
    write_roster_file(tenants_df, str(tmp_path / "roster"))
    assert_same_rows(read_roster_file(spark, str(tmp_path / "roster")), tenants_df)


def test_invalid_roster_rows_are_quarantined_without_failing_the_load(spark, tmp_path):
    # Synthetic file in spreadsheet export format, with a byte order mark and CRLF line endings.
    lines = [
        "tenant_id,tenant_name,crib_spec,emails,inactive",
        '1,"Alpha, Ltd",1-4,"a@example.com,b@example.com",0',
        "2,Beta,4 to 6,b@example.com,0",
        "three,Gamma,7,c@example.com,0",
        "4,Delta,8,d@example.com,no",
        "5,Echo",
    ]
    (tmp_path / "roster.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    roster_df = load_roster(
        spark, str(tmp_path / "roster.csv"), str(tmp_path / "output")
    )
    assert to_sorted_rows(roster_df, "tenant_name", "roster_state") == [
        ("Alpha, Ltd", "active"),
        ("Beta", "rejected"),
        ("Delta", "inactive"),
        ("Echo", "rejected"),
        ("Gamma", "rejected"),
    ]
    rejected_df = REJECTED_TENANTS.at(spark, str(tmp_path / "output")).read()
    assert to_sorted_rows(rejected_df, "tenant_name") == [
        ("Beta",),
        ("Echo",),
        ("Gamma",),
    ]


class EmbeddedDatabase:
    """An in-memory Derby database in the test JVM, populated with plain SQL."""

    TYPES = {"string": "CLOB", "timestamp_ntz": "TIMESTAMP"}

    def __init__(self, spark, tables: dict[str, list[dict]]) -> None:
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{self.url};create=true"
        )
        self.execute = connection.createStatement().execute
        for name, schema in DATABASE_TABLES.items():
            types = [self.TYPES.get(dtype, dtype) for dtype in schema.values()]
            if name in MASTER_TABLES:
                types[0] = "VARCHAR(99)"
            columns = ", ".join(map(" ".join, zip(schema, types, strict=True)))
            self.execute(f"CREATE TABLE {name} ({columns})")
            for start in range(0, len(tables.get(name, [])), 50):
                self.insert(name, tables[name][start : start + 50])

    def insert(self, table: str, rows: list[dict]) -> None:
        values = (
            ", ".join(self._literal(row[c]) for c in DATABASE_TABLES[table])
            for row in rows
        )
        self.execute(f"INSERT INTO {table} VALUES ({'), ('.join(values)})")

    @classmethod
    def _literal(cls, value) -> str:
        if value is None or isinstance(value, int):
            return "NULL" if value is None else str(value)
        text = str(value)
        if len(text) > 30_000:
            return f"CAST({cls._literal(text[:30_000])} AS CLOB) || {cls._literal(text[30_000:])}"
        return "'" + text.replace("'", "''") + "'"


def test_snapshot_command_prints_control_totals(spark, tmp_path, capsys):
    database = EmbeddedDatabase(spark, {"inventory": [{"item": "GL 01"}] * 2})
    (tmp_path / "db.ini").write_text(f"[database]\nurl = {database.url}\n")
    main(["snapshot", str(tmp_path / "db.ini"), str(tmp_path / "snapshot")])
    assert "|inventory|item|2|0|1|10|" in capsys.readouterr().out.replace(" ", "")


def test_unpartitioned_table_is_append_only(spark, tmp_path):
    table = FINISHED_RUNS.at(spark, str(tmp_path))
    with pytest.raises(ValueError, match="only be appended to"):
        table.write(table.read())


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_under_shared_checkpoint_dir():
    session = fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    first = new_scratch_path(session, "work")
    second = new_scratch_path(session, "work")
    assert first.startswith("hdfs://shared/checkpoints/app-1/work-") and first != second


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "work")
