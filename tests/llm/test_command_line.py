"""Tests for the corpus query CLI, invoked as a scheduler would invoke it."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import read_table_rows
from tillbook.llm.__main__ import main


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near-copy-classes" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_query_writes_parquet_output(small_dir, tmp_path):
    main(["personal-data", small_dir, str(tmp_path / "found")])
    assert pq.read_table(tmp_path / "found").num_rows == len(
        read_table_rows(small_dir, "documents")
    )
