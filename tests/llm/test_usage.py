"""Tests that the CLI and README stay in sync with the code."""

import re
from pathlib import Path

from centwise.llm import __main__ as command_line
from centwise.sources.catalog import load_table

README = Path(command_line.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_cli_runs_query_and_writes_output(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["url_verdicts", data_dir, f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == load_table(spark, data_dir, "pages").count()


def test_readme_documents_every_query():
    assert [name for name in command_line.QUERIES if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, data_dir, tmp_path, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    docs, items = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    exec(example, {"docs": docs, "items": items, "folder": f"{tmp_path}/tokens"})
    assert capsys.readouterr().out.endswith(" 2]\n")
