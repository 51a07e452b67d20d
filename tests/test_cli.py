"""The command line lists jobs and runs one."""

import os

from tierline.__main__ import main
from tierline.plans.registry import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)
