"""Tests for the command-line interface."""

import pandas as pd
import pytest
from yearloom.catalog import JOBS
from yearloom.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
