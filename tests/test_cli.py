"""End-to-end CLI tests against the local filesystem."""

import csv

import pytest

from postsieve.cli import main
from postsieve.columns import FEED_SCHEMA
from tests.helpers import make_posting, write_file, table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that checks the exit status and returns stdout and stderr.

    Each `@` in the command expands to the test's temporary directory.
    """

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_migrates_csv_folder_and_runs_daily_and_weekly_searches(spark, tmp_path, run):
    write_file(tmp_path, "data/seen_jobs.csv", "job_url\nu/ledger\n", modified=1)
    write_file(tmp_path, "data/raw/jobs_1.csv", "job_url\nu/file\n", modified=1)
    write_file(
        tmp_path,
        "searches.toml",
        'titles = ["cook"]\nlocations = ["Port"]\n',
        modified=1,
    )
    feed = [
        make_posting(n, url)
        for n, url in enumerate(["u/ledger", "u/file", "u/new", "u/new"])
    ]
    feed.append(make_posting(9, "u/undated", date_posted=None))
    table(spark, FEED_SCHEMA, feed).write.parquet(str(tmp_path / "feed"))
    assert "has 1 days" in run("store-feed --feed @feed --to @days")
    assert "has 4 URLs" in run("remember-feed --store @listed --feed @days")
    search_args = (
        "--store @store --searches @searches.toml --feed @days --as-of 2025-04-02T18:00"
    )

    output = run(f"24h {search_args} --data @data --to @out")
    assert "cook | Port | 5\nfound 5 rows; removed 1 duplicates, 1 undated" in output
    assert "run 1: 3 rows: 2 seen, 1 new" in output
    report_path = "out/output/jobs_new_2025-04-02_18-00.csv"
    (record,) = csv.DictReader((tmp_path / report_path).read_text().splitlines())
    assert (record["job_url"], record["batch_label"]) == (
        "u/new",
        "jobs_new_2025-04-02_18-00",
    )
    for source_args in ("--store @store", "--data @out", f"@{report_path}"):
        assert "Port | u/new |  | Cook" in run(f"view {source_args}")
    output = run("seen --store @copy --data @out")
    assert (
        "raw/jobs_24h_2025-04-02_18-00.csv | 3 | 1" in output and "total | 3" in output
    )

    run("compact-ledger --store @store --buckets 2")
    assert "run 2: stored 3 rows" in run(f"collect {search_args} --hours 168")
    assert "3 seen, 0 new" in run("filter --store @store")
    assert "jobs_168h_2025-04-02_18-00 | jobs_new_" in run("log --store @store")
    assert "no run is unfinished" in run("resume --store @store")
    run("export-ledger --store @store --to @ledger")
    assert "added 3 URLs" in run("import-ledger --store @other @ledger")


def test_filters_and_views_csv_files(tmp_path, run):
    write_file(tmp_path, "data/raw/jobs_2.csv", "job_url\na\nb\n", modified=1)
    write_file(tmp_path, "data/raw/jobs_1.csv", "job_url\nb\n", modified=2)
    report_csv = "location,job_url,company,title\nPort"
    write_file(tmp_path, "data/output/jobs_new_1.csv", report_csv, modified=1)

    assert "Port" in run("view --data @data")
    assert "run `seen` first" in run("filter --store @store --data @data", status=1)
    run("seen --store @store")
    assert "1 rows: 0 seen, 1 new" in run("filter --store @store --data @data")
    assert "3 rows: 2 seen, 1 new" in run("filter --store @store --data @data --all")
    assert "wrote 1 rows of run 2" in run("export --store @store --to @out")
    assert "Port" in run("view --data @data jobs_new_1.csv")
    assert "does not exist" in run("view --data @data jobs_new_2.csv", status=1)
    assert (tmp_path / "data/seen_jobs.csv").read_text().split() == [
        '"job_url"',
        '"a"',
        '"b"',
    ]


def test_data_folder_commands_work_without_store(tmp_path, run):
    header = "location,job_url,company,title\n"
    write_file(tmp_path, "data/raw/jobs_1.csv", f"{header}Port,a", modified=1)
    assert "total | 1" in run("seen --data @data")
    write_file(
        tmp_path, "data/raw/jobs_2.csv", f"{header}Port,a\nPort,b,Acme,Cook", modified=2
    )
    assert "1 seen, 1 new; the ledger went from 1 to 2" in run("filter --data @data")
    assert run("view --data @data").splitlines()[1:] == ["Port | b | Acme | Cook"]
    assert "raw/jobs_2.csv | new | ok | 2 | 1" in run(
        "sync --store @store --data @data"
    )
    assert "name a --store" in run("filter", status=1)


def test_filter_and_view_read_all_rows_from_explicit_path(tmp_path, run):
    records = "".join(f"Port,u{n},,\n" for n in range(300))
    write_file(
        tmp_path,
        "mail/list[1].csv",
        f"location,job_url,company,title\n{records}",
        modified=1,
    )
    run("seen --store @store")
    assert "300 rows: 0 seen, 300 new" in run("filter --store @store @mail/list[1].csv")
    assert run("view @mail/list[1].csv").count("Port") == 300
    for command in ("view", "filter --store @store @mail/list[1].csv"):
        assert "does not exist" in run(f"{command} @mail/absent.csv", status=1)


def test_recorded_runs_are_cleaned_retried_summarised_and_published(
    tmp_path, odd_dir, run
):
    write_file(tmp_path, "searches.toml", "titles = []\nlocations = []", modified=1)
    results, feed = (
        f"{odd_dir}/{name}.parquet" for name in ("search_results", "board_postings")
    )
    runs, errors = (
        f"{odd_dir}/{name}.parquet" for name in ("scrape_runs", "search_errors")
    )
    run("seen --store @store")
    assert "store/quarantine" in run(
        f"clean --store @store --results {results} --runs {runs}"
    )
    run("resume --store @store")
    retry_args = f"--searches @searches.toml --errors {errors} --runs {runs}"
    assert " new" in run(f"retry --store @store --feed {feed} {retry_args}")
    assert "edition=1" in run(f"versions --store @store --feed {feed}")
    assert "est_total" in run(f"summarise --store @store --results {results}")
    run(f"screen --store @store --results {results} --to @unseen")
    run("publish --store @store --to @out")
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "output",
        "raw",
        "seen_jobs.csv",
    ]


def test_predefined_query_prints_or_writes_results(spark, tmp_path, odd_dir, run):
    assert "n_duplicates" in run(f"query --tables {odd_dir} clean_stats")
    run(f"query --tables {odd_dir} --to @grid search_grid")
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 7 * 6


def test_user_errors_are_reported_without_traceback(tmp_path, run):
    write_file(tmp_path, "searches.toml", 'title = ["cook"]', modified=1)
    daily_command = "24h --store @store --searches @searches.toml"
    assert "does not exist" in run(f"{daily_command} --feed @absent", status=1)
    assert "cannot use" in run(f"{daily_command} --client builtins:dict", status=1)


def test_rejects_invalid_lookback_window():
    with pytest.raises(SystemExit):
        main("collect --store s --searches s.toml --feed f --hours 48".split())
