import json

import pytest

from tests.support import (
    make_history_df,
    make_messages_df,
    report,
    collect_sorted_rows,
    vector,
)
from wakeline.cli import build_parser, main
from wakeline.jobs.upkeep import COMPACTED_SCHEMA
from wakeline.operators import delivery
from wakeline.schema import RECEIPTS
from wakeline.sources.history import read_history
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog


@pytest.fixture
def cli(spark, data_root, tmp_path, capsys):
    """Return a CLI runner that expands ``{out}`` to a temp directory and other placeholders to sample data paths."""
    data_dir = data_root / "sf0.001"
    table_paths = {
        name: data_dir / f"state_{name}.parquet"
        for name in ("history", "messages", "snapshots")
    }

    def run_command(command: str) -> str:
        main(
            [
                arg.format(out=tmp_path, data=data_dir, **table_paths)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def size(spark, tmp_path):
    return lambda path: spark.read.parquet(str(tmp_path / path)).count()


def test_help_lists_subcommands():
    assert "screen-messages" in build_parser().format_help()


def test_stages_run_individually_and_chained(cli, size):
    table_args = "--warehouse {out}/warehouse --database cli_stages"
    publish_output = cli(
        "publish --snapshots {snapshots} --log {out}/log --report {out}/report --bulk --cap 5"
    )
    cli(f"ingest --log {{out}}/log {table_args} --checkpoint {{out}}/ingest --drain")
    cli("export --history {out}/warehouse/cli_stages/state_history --output {out}/view")
    assert f"sent={size('warehouse/cli_stages/state_history')}," in publish_output

    for _ in range(2):
        cli(
            f"chain --snapshots {{snapshots}} --log {{out}}/log2 {table_args} --table chained --checkpoint {{out}}/chain "
            "--output {out}/view2 --bulk --cap 5"
        )
        assert size("warehouse/cli_stages/chained") == size("log2") == size("log")
    counts = [
        json.loads(cli(f"status --view {{out}}/{view}"))["count"]
        for view in ("view", "view2")
    ]
    assert counts[0] == counts[1] > 0


def test_producer_receipts_reconcile_with_message_log(spark, tmp_path, cli):
    cli(
        "publish --snapshots {snapshots} --log {out}/log --receipts {out}/receipts --bulk --batch-size 3"
    )
    messages_df = MessageLog(spark, f"{tmp_path}/log").read()
    receipts_df = AppendLog(spark, f"{tmp_path}/receipts", RECEIPTS).read()
    assert set(
        collect_sorted_rows(delivery.reconcile(receipts_df, messages_df), "status")
    ) == {("match",)}
    assert set(collect_sorted_rows(receipts_df, "batch_size")) == {(1,), (2,), (3,)}
    assert (
        delivery.match_receipts(messages_df, receipts_df)
        .filter("latency_ms IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "provider, history",
    [("parquet", "{out}/parquet_all/state_history"), ("orc", "orc_all.state_history")],
)
def test_jobs_run_against_shared_history_table(spark, tmp_path, cli, provider, history):
    def count_reports_and_rows():
        history_df = read_history(spark, history.format(out=tmp_path), COMPACTED_SCHEMA)
        return history_df.selectExpr("sum(coalesce(copies, 1))", "count(*)").first()

    make_history_df(
        spark, [report("a", 1), report("a", 1), report("b", 1)]
    ).write.parquet(f"{tmp_path}/old")
    make_messages_df(spark, [report("c", 1), report("d", 1)]).write.parquet(
        f"{tmp_path}/backlog"
    )
    log = MessageLog(spark, f"{tmp_path}/log")
    table_args = f"--warehouse {{out}} --database {provider}_all"
    ingest_command = (
        f"ingest --log {{out}}/log {table_args} --checkpoint {{out}}/progress --drain"
    )

    cli(f"backfill {table_args} --provider {provider} --history {{out}}/old")
    log.append(make_messages_df(spark, [report("b", 1), report("c", 1)]))
    cli(ingest_command)
    cli(f"merge --messages {{out}}/backlog --history {history}")
    assert count_reports_and_rows() == (6, 6)
    for _ in range(2):
        cli(f"compact --history {history} --output {history}")
        assert count_reports_and_rows() == (6, 4)
    log.append(make_messages_df(spark, [report("e", 1)], first=2))
    cli(ingest_command)
    assert count_reports_and_rows() == (7, 5)
    cli(f"export --history {history} --output {{out}}/view")
    cli(f"refresh --history {history} --output {{out}}/json --json --times 1")
    for view in ("view", "json"):
        assert spark.read.json(f"{tmp_path}/{view}/refresh=0/flights").count() == 5


def test_maintenance_commands(cli, size):
    cli("backfill --warehouse {out} --database cli_upkeep --history {history}")
    history_arg = "--history {out}/cli_upkeep/state_history"
    initial_count = size("cli_upkeep/state_history")
    cli(f"merge --messages {{messages}} {history_arg}")
    total_count = size("cli_upkeep/state_history")

    cli(f"compact {history_arg} --output {{out}}/compact")
    cli(
        f"expire {history_arg} --output {{out}}/kept --archive {{out}}/archive --retention 3600"
    )
    cli(
        f"screen-states {history_arg} --output {{out}}/clean --quarantine {{out}}/faulty"
    )
    cli(
        f"extract {history_arg} --output {{out}}/north-east --lamin 0 --lomin 0 --lamax 90 --lomax 180"
    )
    cli(f"sample {history_arg} --output {{out}}/sample --share 0.5")
    cli(f"republish {history_arg} --log {{out}}/log")
    cli(
        f"keep-latest {history_arg} --output {{out}}/view --checkpoint {{out}}/progress --drain"
    )
    assert (
        json.loads(cli("status --view {out}/view"))["count"]
        == size("view/refresh=0/flights")
        > 0
    )
    assert (
        initial_count
        < total_count
        == size("kept") + size("archive")
        == size("clean") + size("faulty")
        == size("log")
    )
    assert all(
        0 < size(name) < total_count for name in ("compact", "north-east", "sample")
    )


def test_view_commands(cli, size):
    cli("refresh --history {history} --output {out}/view --times 1 --interval 5")
    cli("upsert --output {out}/latest --history {history} --messages {messages}")
    cli("query --name current_view --data {data} --output {out}/queried")
    status = json.loads(cli("status --view {out}/view"))
    assert status["pull_interval"] == 5 and status["count"] == size("queried") == size(
        "latest/version=0"
    )

    show_output = cli("show --view {out}/view --grounded --search 000000")
    assert [
        line.split("|")[2] for line in show_output.splitlines() if line.startswith("|")
    ] == ["icao24", "000000"]
    assert "geo_altitude" in cli("show --view {out}/view --select 000000")


def test_streaming_commands(spark, data_root, tmp_path, cli, size):
    for name in ("state_messages", "state_snapshots", "send_receipts"):
        spark.read.parquet(str(data_root / f"sf0.001/{name}.parquet")).write.parquet(
            str(tmp_path / name)
        )
    commands = {
        "published": "keep-publishing --snapshots {out}/state_snapshots --bulk --log",
        "distinct": "follow --result distinct-messages --log {out}/state_messages --output",
        "alerts": "alert --boxes {data}/watch_boxes.parquet --log {out}/state_messages --output",
        "latency": "time-deliveries --receipts {out}/send_receipts --log {out}/state_messages --output",
    }
    for output, command in commands.items():
        cli(
            f"{command} {{out}}/{output} --checkpoint {{out}}/progress/{output} --drain"
        )
    assert all(
        size(path)
        for path in ("published", "distinct", "alerts/events", "latency/outcomes")
    )


def test_ingests_raw_responses_into_orc_table(spark, tmp_path, cli, size):
    (tmp_path / "landed/feed").mkdir(parents=True)
    for name, icao24 in (("first", "71aa01"), ("second", "71aa02")):
        response = {"time": 5, "states": [vector(report(icao24, 5))]}
        (tmp_path / f"landed/feed/{name}.json").write_text(
            json.dumps(response, indent=2)
        )
    cli(
        "chain --snapshots {out}/landed --raw --log {out}/log --warehouse {out} --database cli_raw --provider orc "
        "--checkpoint {out}/chain --output {out}/view"
    )
    cli(
        "keep-publishing --snapshots {out}/landed --raw --log {out}/streamed --checkpoint {out}/progress --drain"
    )
    history_df = spark.read.schema("icao24 string, origin_country string").orc(
        str(tmp_path / "cli_raw/state_history")
    )
    assert collect_sorted_rows(history_df, "icao24") == [("71aa01",), ("71aa02",)]
    assert size("streamed") == 2
