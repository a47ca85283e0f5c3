"""End-to-end CLI tests for loading files into a table and exporting them."""

import pytest

from loadbay.cli import main
from loadbay.jobs.index import all_jobs
from tests.helpers import assert_rows_equal


@pytest.fixture
def cli(spark, capsys, tmp_path):
    """Provide a function that runs a command against the `people` table and returns its exit code and output."""
    args_file = tmp_path / "target.args"
    args_file.write_text(f"--url={tmp_path / 'depot'}\n--table=people\n")

    def run(command, *args):
        exit_code = main([command, f"@{args_file}", *map(str, args)])
        return exit_code, "".join(capsys.readouterr()).strip()

    return run


@pytest.fixture
def people(cli, folders, tmp_path):
    (tmp_path / "people.csv").write_text('person-id, name\n1, "Doe, A"\n2,\n')
    assert cli("load", tmp_path / "people.csv", "--format=csv") == (0, "create: 2 rows")
    return folders.table("people")


def test_load_validates_schema_and_check_is_dry_run(cli, people, tmp_path):
    (tmp_path / "more.json").write_text('{"name": "Roe", "person_id": 3}\n')
    append_args = tmp_path / "more.json", "--format=json", "--mode=append"
    exit_code, output = cli("load", *append_args)
    assert (
        exit_code == 1
        and "person_id is bigint in the frame but int in the table" in output
    )
    assert cli("check", *append_args, "-o", "schemaCheckEnabled=false") == (
        0,
        "append: person_id, name",
    )
    assert people.count() == 2
    assert cli("load", *append_args, "-o", "schemaCheckEnabled=false") == (
        0,
        "append: 1 rows",
    )
    assert_rows_equal(people.read(), [(1, "Doe, A"), (2, None), (3, "Roe")])
    assert "Roe" in cli("show")[1]


def test_stream_ingests_each_file_exactly_once(cli, people, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for n in (3, 4):
        (input_dir / f"{n}.json").write_text(f'{{"person_id": {n}}}\n')
        result = cli(
            "stream", input_dir, "--format=json", "--progress", tmp_path / "progress"
        )
        assert result == (0, f"[dbo].[people] holds {n} rows")


def test_export_and_extract_match_source_table(spark, cli, people, tmp_path):
    assert_rows_equal(
        spark.read.parquet(cli("export", tmp_path / "export")[1]), people.read()
    )
    for _ in range(2):
        assert cli("extract", tmp_path / "extract", "--column=person_id")[0] == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "extract")).drop("run_no"), people.read()
    )


def test_overwritten_data_folder_is_listed_as_unused(cli, people, tmp_path):
    assert cli("unused") == (0, "")
    (old_folder,) = people.manifest().folders
    cli("load", tmp_path / "people.csv", "--format=csv", "--mode=overwrite")
    assert cli("unused") == (0, (people.folder / old_folder).path)


def test_jobs_are_listed_and_run_by_name(spark, capsys, sample_dir, tmp_path):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    assert (
        main(["run", "country_index", sample_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        all_jobs()["country_index"](spark, sample_dir),
    )
    assert main(["run", "no_such_job", sample_dir]) == 1
