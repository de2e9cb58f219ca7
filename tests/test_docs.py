"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

import centwise
from centwise import cli
from centwise.plans.registry import discover_queries

ROOT = Path(__file__).resolve().parent.parent
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_all_jobs_and_named_queries_are_documented():
    catalog = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"| `{name}` |" not in catalog] == []
    assert [job.name for job in cli.COMMANDS if f"`{job.name}`" not in README] == []


def test_readme_example_runs(spark, monkeypatch, capsys):
    monkeypatch.setattr(centwise, "build_session", lambda name: spark)
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {})
    assert re.findall(r"\d+\.\d+", capsys.readouterr().out) == ["83.33", "116.67"]
