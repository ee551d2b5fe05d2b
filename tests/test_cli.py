"""Tests for the command-line interface."""

import pytest

from lowtide.catalog import discover_jobs
from lowtide.cli import main
from tests.builders import write_landing_tables


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.usefixtures("spark")
def test_rejected_load_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="No page lists any index member"):
        main(["index_flag_refresh", "--data", write_landing_tables(tmp_path)])


@pytest.mark.parametrize(
    ("option", "value"), [("--min-price", "five"), ("--pullback-edges", "5,10,40,20")]
)
def test_invalid_value_error_includes_option_name(capsys, option, value):
    with pytest.raises(SystemExit):
        main(["stock_screen", "--data", "anywhere", option, value])
    assert option in capsys.readouterr().err.splitlines()[-1]
