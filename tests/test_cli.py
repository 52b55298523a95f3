"""The command line lists every registered job."""

from __future__ import annotations

from farebox.cli import main
from farebox.plans.registry import QUERIES


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(QUERIES)


def test_freshness_fails_when_a_source_is_too_old(spark, sf_small, capsys, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    assert main(["freshness", sf_small, "--as-of", "2100-01-01"]) == 1
    assert main(["freshness", sf_small, "--as-of", "2019-01-01"]) == 0
    assert capsys.readouterr().out.count("pass") == 2
