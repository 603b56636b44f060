import inspect

import pytest

from tastemill import cli
from tastemill.sources.store import Store
from tests.support import rows


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_arguments_match_job_signature(name):
    job, *arguments = cli.COMMANDS[name]
    options = [
        argument for argument in arguments if isinstance(argument, cli.OptionGroup)
    ]
    keywords = [
        keyword
        for option in options
        for keyword in ([option.keyword] if option.build else option.flags)
    ]
    inspect.signature(job).bind(
        *range(len(arguments) - len(options)), **dict.fromkeys(keywords)
    )


def test_import_summary_and_recommend(spark, command, tmp_path):
    path = tmp_path / "ratings.txt"
    root = tmp_path / "store"
    path.write_text("".join(f"{n % 7} {n % 13} {1 + n % 5} 0\n" for n in range(200)))
    command("import-ratings", path, root)
    assert "7 users rated 13" in command("summary", root / "ratings")

    report = command(
        "recommend",
        root / "ratings",
        root,
        "--ranks",
        2,
        3,
        "--iterations",
        2,
        "--k",
        4,
    )
    assert (
        "160 train, 20 validation, 20 test" in report
        and report.count("Validation RMSE") == 2
    )
    user_lists = rows(Store(spark, str(root)).read("user_lists"), "itemids")
    assert [itemids.count(",") for (itemids,) in user_lists] == [3] * 7


def test_stream_command_processes_available_input(spark, command, odd_dir, tmp_path):
    command("stream-trending", f"{odd_dir}/rating_feed.parquet", tmp_path)
    assert Store(spark, str(tmp_path)).read("trending_items").count() > 0


def test_query_command_prints_or_writes_result(spark, command, odd_dir, tmp_path):
    assert "n_users" in command("query", "rating_summary", odd_dir)
    assert (
        command("query", "item_popularity", odd_dir, "--output", tmp_path / "top") == ""
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 50


def test_list_folders_and_publish_expose_latest_table_version(spark, command, tmp_path):
    path = tmp_path / "ratings.txt"
    root = tmp_path / "store"
    target = tmp_path / "published"
    for rating in (3, 5):
        path.write_text(f"1 2 {rating} 4\n")
        command("import-ratings", path, root)
        command("publish", root, target)
    name, role, folder = (
        command("list-folders", root, "--tables", "ratings").strip().split("\t")
    )
    assert (name, role) == ("ratings", "parts")
    for table_path in (folder, str(target / "ratings")):
        assert rows(spark.read.parquet(table_path), "rating") == [(5,)]
    assert spark.read.parquet(str(target / "user_lists")).columns == [
        "doc_id",
        "userid",
        "itemids",
        "written_at",
    ]
