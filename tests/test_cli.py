import re
import shlex
from pathlib import Path

import pytest

from kerbline.cdc.sql import CHANGES
from kerbline.cli import build_parser
from kerbline.cli.jobs import JOBS
from kerbline.cli.operations import OPERATIONS
from kerbline.storage import files
from kerbline.streaming.sql import CITY_FARES_STREAM
from kerbline.trips.sql import FARES_BY_CITY
from tests.support import at, get_sample_data_dir


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.001")


def test_every_command_is_listed_in_help_and_readme():
    readme_words = set(
        re.findall(r"[\w-]+", (Path(__file__).parent.parent / "README.md").read_text())
    )
    command_names = [
        function.__name__.replace("_", "-") for function in (*OPERATIONS, *JOBS)
    ]
    assert len(set(command_names)) == len(command_names)
    assert (
        set(command_names) <= set(build_parser().format_help().split()) & readme_words
    )
