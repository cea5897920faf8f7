"""Command lines print their usage and exit 1 when arguments are missing."""

import pytest

from feedlens.streaming import analysis


@pytest.mark.parametrize("main", [analysis.main])
@pytest.mark.parametrize("args", [[], ["brokers"], ["brokers", "topic"]])
def test_usage_and_exit_code(capsys, main, args):
    assert main(args) == 1
    err = capsys.readouterr().err
    assert err.startswith("usage:")
