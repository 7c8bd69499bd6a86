"""Each snapshot query against its DuckDB SQL, on clean and odd tables."""

from pathlib import Path

import pytest

from shelfwise.plans import snapshot
from tests.compare import diff, duckdb_result

SQL_DIR = Path(snapshot.__file__).parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


def check(spark, name, folder):
    df = getattr(snapshot, name)(spark, folder)
    cols, expected = duckdb_result((SQL_DIR / f"{name}.sql").read_text(), folder)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[f.stem for f in SQL_FILES])
def test_query_matches_sql(spark, small_dir, sql_file):
    check(spark, sql_file.stem, small_dir)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[f.stem for f in SQL_FILES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, sql_file):
    # Tables with nulls, repeated rows and repeated keys.
    check(spark, sql_file.stem, odd_dir)
