from pathlib import Path

import kerbline.llm
from kerbline.cli import build_parser
from kerbline.llm.__main__ import COMMANDS


def test_all_commands_are_listed_in_help_and_readme():
    readme = Path(kerbline.llm.__file__).with_name("README.md").read_text()
    help_text = build_parser(COMMANDS).format_help()
    names = [command.__name__.replace("_", "-") for command in COMMANDS]
    assert all(name in help_text and f"`{name}`" in readme for name in names)
