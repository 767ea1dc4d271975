"""Test the command-line interface for the corpus jobs."""

from concilio.cli import collect_jobs, main
from concilio.llm import queries


def test_lists_jobs_with_descriptions_and_excludes_helpers(capsys):
    main([], collect_jobs(queries))
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "near_duplicates" in descriptions and "read_table" not in descriptions
    assert all(description.endswith(".") for description in descriptions.values())
