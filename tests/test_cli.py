"""The command line runs a named query and rejects unknown names."""

from __future__ import annotations

import pytest

from emporium.__main__ import main


def test_query_command(spark, sf0001, capsys):
    assert main(["query", sf0001, "payment_type_mix", "--limit", "3"]) == 0
    out = capsys.readouterr().out
    assert "payment_type" in out and "credit_card" in out


def test_unknown_query(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["query", sf0001, "no_such_query"])


def test_explain_command(spark, sf0001, capsys):
    assert main(["explain", sf0001, "monthly_revenue"]) == 0
    assert "Physical Plan" in capsys.readouterr().out
