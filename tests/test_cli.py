"""End-to-end tests for typical CLI workflows. All names and keys are synthetic."""

from importlib import resources

import pytest

from adweir import cli
from adweir.storage.tables import AppendTable
from tests import brute_force as slow
from tests.support import CSV_HEADER, values


@pytest.fixture
def adweir(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setenv("ADWEIR_KEY_TOKEN", "test-key")
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


def test_relay_ingest_replay_and_compact(spark, tmp_path, adweir, capsys):
    (tmp_path / "a.lines").write_bytes(
        b'{"SiteTag": "m\xe9t\xe9o"}\n{SiteTag: "loose"}\n'
    )
    (tmp_path / "a.csv").write_bytes(
        CSV_HEADER + b"east,old,d,csv,Sam,7,1,1,1,sam@example.com\n"
    )
    (tmp_path / "report").write_text('[{"SiteTag": 7}]')
    table_args = "--raw-table ~/raw --quarantine-table ~/bad"

    adweir(f"create {table_args} --count-table ~/counts --topic ~/topic")
    for _ in range(2):
        adweir("relay --files ~/*.lines --topic ~/topic --checkpoint ~/relay --once")
        adweir(
            f"ingest {table_args} --count-table ~/counts --checkpoint ~/ingest --once --topic ~/topic "
            "--api-url file://~/report --csv-files ~/*.csv "
            "--template seller_tokens --inspect-template contact_data"
        )
    adweir(f"replay {table_args} --recovered-table ~/recovered")
    adweir(
        "repair --quarantine-table ~/bad --count-table ~/counts --checkpoint ~/repair"
    )
    adweir("compact --table ~/raw")
    adweir("superseded --table ~/raw")

    appended_files = map(str, (tmp_path / "raw" / "loads").glob("*/*.parquet"))
    assert capsys.readouterr().out.splitlines() == sorted(appended_files)
    raw_df, counts_df = (
        AppendTable(spark, tmp_path / name).read() for name in ("raw", "counts")
    )
    assert values(raw_df, "SiteTag", "Salesperson", "Type") == [
        ("7", None, None),
        ("csv", slow.compute_token("Sam"), "[EMAIL]"),
        ("loose", None, None),
        ("météo", None, None),
    ]
    assert values(counts_df, "SiteTag") == ["7", "csv", "météo"]


def test_create_ingest_widen_and_compact_catalog_table(spark, tmp_path, adweir, capsys):
    (tmp_path / "report").write_text('[{"SiteTag": "a", "Currency": "EUR"}, 5]')
    new_schema_path = resources.files("adweir") / "schemas" / "raw_served.json"
    table_args = "--raw-table cli_raw --quarantine-table cli_bad"
    ingest_command = (
        f"ingest {table_args} --checkpoint ~/ingest --once --api-url file://~/report"
    )

    adweir(f"create {table_args} --table-folder ~")
    adweir(ingest_command)
    adweir(f"widen --table cli_raw --fields {new_schema_path}")
    adweir(f"{ingest_command} --launch second --raw-fields {new_schema_path}")
    adweir("compact --table cli_raw")
    adweir("superseded --table cli_raw")

    assert capsys.readouterr().out.startswith(f"file:{tmp_path}/cli_raw/load_day=")
    assert values(spark.table("cli_raw"), "SiteTag", "Currency") == [
        ("a", None),
        ("a", "EUR"),
    ]
    assert values(spark.table("cli_bad"), "feed", "position") == [("api", 2)] * 2


@pytest.mark.parametrize(
    "more, complaint",
    [
        ("", "at least one source"),
        ("--csv-files ~/*.csv", "need a de-identification template"),
        ("--topic ~/topic --deidentify messages", "needs --template"),
        ("--database-url jdbc:none", "--database-query"),
        ("--topic ~/topic", "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(adweir, capsys, more, complaint):
    with pytest.raises(SystemExit):
        adweir(
            f"ingest --raw-table ~/raw --quarantine-table ~/bad --checkpoint ~/saved {more}"
        )
    assert complaint in capsys.readouterr().err


def test_lists_built_in_runs_and_writes_run_output(
    spark, tmp_path, adweir, sample, capsys
):
    adweir("list")
    assert "count_log_totals: The count table's deltas" in capsys.readouterr().out
    adweir(f"run count_log_totals {sample.folder} --output ~/totals")
    assert not spark.read.parquet(str(tmp_path / "totals")).isEmpty()
