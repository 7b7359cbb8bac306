from __future__ import annotations

import pytest

from gymfold import open_database
from gymfold.jobs.exchange import export_tables, import_csv
from gymfold.schema import TABLES
from tests.support.compare import assert_rows, collect_rows
from tests.support.scenarios import make_edge_case_club

# Synthetic strings that CSV readers often parse incorrectly.
EDGE_CASE_TEXTS = [
    "",
    " ",
    None,
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    "#",
    "NULL",
]


def test_csv_and_parquet_round_trip_preserves_tables(spark, tmp_path):
    club = make_edge_case_club(seed=3)
    for text in EDGE_CASE_TEXTS:
        club.add("maquinas", descripcion=text)
    export_tables(
        spark, club.write(tmp_path / "raw"), tmp_path / "csv", file_format="csv"
    )
    import_csv(spark, tmp_path / "csv", tmp_path / "imported")
    summary = export_tables(spark, tmp_path / "imported", tmp_path / "parquet")

    row_counts = {row["table_name"]: row["filas"] for row in collect_rows(summary)}
    assert row_counts == {name: len(club[name]) for name in TABLES} | {
        "roles": 5,
        "estados": 5,
    }
    db = open_database(spark, tmp_path / "parquet")
    for name in TABLES:
        assert_rows(db[name], club[name])


@pytest.mark.parametrize(
    "session",
    ["1,,,,2025-06-01,nueve,10:00:00,5", "1,,,,2025-06-31,09:00:00,10:00:00,5"],
)
def test_import_fails_on_malformed_value(spark, tmp_path, session):
    for name, table in TABLES.items():
        lines = [",".join(table.columns), *([session] if name == "horarios" else [])]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match="no time of day: nueve|horarios.csv"):
        import_csv(spark, tmp_path, tmp_path / "out")
