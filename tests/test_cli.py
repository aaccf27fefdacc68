"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from featureworks import cli
from featureworks.sources.tables import table_location
from featureworks.sources.versioned import read_published
from tests.support import read_records, write_files


@pytest.fixture
def run(spark, tiny_tables, tmp_path, capsys):
    """Return a CLI runner that resolves ``@name`` to a fixture table and ``./name`` to a path under ``tmp_path``."""
    files = {
        f"exports/{row['file_name']}": row["content"].encode()
        for row in read_records(tiny_tables, "car_csv_files")
    }
    files |= {
        row["file_path"]: row["content"]
        for row in read_records(tiny_tables, "leaf_files")
    }
    write_files(tmp_path, files)

    def resolve_arg(arg):
        if arg.startswith("@"):
            return table_location(tiny_tables, arg[1:])
        return str(tmp_path / arg) if arg.startswith("./") else arg

    def run_command(line):
        cli.main([resolve_arg(arg) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


def test_price_report_from_csv_directory(spark, run, tmp_path):
    assert "transmission_index" in run("price-report ./exports ./report")
    assert read_published(spark, str(tmp_path / "report" / "errors")).count() == 2


@pytest.mark.parametrize(
    ("lines", "shown"),
    [
        (["load-csv ./exports ./out"], "accepted"),
        (["ingest-csv ./exports ./out"], "km_driven"),
        (["stream-csv ./exports ./out"], "accepted"),
        (
            [
                "store-listings @car_listings ./out",
                "merge-arrivals @car_arrivals ./out",
            ],
            "inserted",
        ),
        (
            [
                "train-prices @car_listings ./model",
                "price-arrivals @car_arrivals ./model ./out",
            ],
            "priced",
        ),
        (["scan-photos ./Training ./out --on-unreadable skip --upright"], "jpeg"),
        (
            [
                "build-descriptors ./Training ./out",
                "refresh-descriptors @leaf_uploads ./out",
            ],
            "unlabelled",
        ),
        (
            [
                "train-photos ./Training ./a --family knn",
                "diagnose-uploads @leaf_uploads ./a/model ./b",
            ],
            "classified",
        ),
    ],
)
def test_commands_print_expected_output(run, lines, shown):
    assert shown in [run(line) for line in lines][-1]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert "OUTPUT" in capsys.readouterr().out
