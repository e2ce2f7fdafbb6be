"""End-to-end tests that run every CLI command against files on disk."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tests.awkward_recordings import write_awkward_recordings
from tests.catalogue import SQL_STATEMENTS, side_by_side
from tests.support import (
    assert_same_rows,
    at,
    device_payload,
    create_df,
    collect_sorted_rows,
    run_sql,
    sql_rows,
    word,
)
from tidemark.cli import build_parser
from tidemark.commands import COMMANDS
from tidemark.sources.recordings import RECORDINGS
from tidemark.streaming.tables import AppendTable, SnapshotTable, UpsertTable

INPUT_FOLDERS = {
    "activity": "session_lines",
    "clicks": "ad_click_messages",
    "devices": "device_messages",
    "heroes": "hero_messages",
    "impressions": "impression_messages",
    "joined": "work/ad_join_reconciliation/live/output",
    "model": "model",
    "receipts": "ingest_receipts",
    "state": "work/word_state_inventory/live/checkpoint",
    "topics": "",
    "users": "user_details",
    "web": "click_log_lines",
    "words": "word_messages",
}
# Command -> (upstream command it depends on, work subdirectory the upstream command runs in).
UPSTREAM_JOBS = {
    "ad_join_reconciliation": ("ad_click_interval_join", "live"),
    "device_late_correction": ("device_counts_and_iphone_route", ""),
    "device_quarantine_replay": ("device_event_store", ""),
    "word_state_inventory": ("word_watermarked_counts", "live"),
}
# Command -> (table directory, upsert keys), for outputs that equal the query of the same name.
RESULT_TABLES = {
    "ad_join_backfill": ("", None),
    "cart_click_extract": ("", None),
    "click_log_file_audit": ("", None),
    "delimited_line_quarantine": ("quarantine", None),
    "device_event_archive": ("archive", None),
    "device_user_inner_join": ("enriched", None),
    "device_user_left_join": ("enriched", None),
    "tick_derived_columns": ("ticks", None),
    "topic_ingest_repair": ("findings", None),
    "visit_summaries": ("", None),
    "campaign_hourly_click_rate": ("click_rates", ["campaign", "hour_start"]),
    "hero_current_roster": ("roster", ["msg_key"]),
    "location_window_counts": ("location_counts", ["window_start", "user_location"]),
    "user_latest_activity": ("activity", ["user_id"]),
    "user_profile_history": ("history", ["user_id", "version_no"]),
    "user_profile_upsert": ("profiles", ["user_id"]),
    "web_app_daily_activity": ("daily_activity", ["user_id", "event_date"]),
    "word_sliding_counts": ("counts", ["window_start", "word"]),
    "word_tumbling_counts": ("counts", ["window_start", "word"]),
}
# Command name prefixes -> `--source` directory. The first match is used.
COMMAND_SOURCES = {
    ("click_log", "cart_click"): "click_log_lines",
    ("hero",): "hero_messages",
    ("tick",): "counter_ticks",
    ("running_word", "word_count", "frequent_words"): "text_lines",
    ("word", "latest_offset"): "word_messages",
    ("session",): "session_lines",
    ("user_profile",): "user_details",
    ("score",): "impression_messages",
    ("",): "device_messages",
}


def run(spark, name: str, work_dir: Path, *flags: str, **inputs) -> Path:
    """Run a command with its output and checkpoint under `work_dir` and return the output path."""
    paths = {**inputs, "output": work_dir / "output"}
    if COMMANDS[name].trigger:
        paths["checkpoint"] = work_dir / "checkpoint"
    options = [f"--{option}={value}" for option, value in paths.items()]
    args = build_parser().parse_args([name, *options, *flags])
    args.run(spark, args)
    return paths["output"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> Path:
    """Write the recordings and, next to each, an equivalent source directory for live jobs."""
    root = Path(write_awkward_recordings(tmp_path_factory.mktemp("folders")))
    for name in RECORDINGS:
        (root / name).mkdir()
        table = pq.read_table(root / f"{name}.parquet")
        if "file_name" not in table.column_names:
            pq.write_table(table, root / name / "first.parquet")
            continue
        for line in table.to_pylist():
            with (root / name / line["file_name"]).open("a", encoding="utf-8") as file:
                print(line["line_text"], file=file)
    ad_inputs = {name: root / INPUT_FOLDERS[name] for name in ("impressions", "clicks")}
    run(spark, "train_click_model", root / "training", **ad_inputs).rename(
        root / "model"
    )
    return root


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    def run_command(session, name: str, work_dir: Path) -> Path:
        source = next(
            folder
            for prefixes, folder in COMMAND_SOURCES.items()
            if name.startswith(prefixes)
        )
        command = COMMANDS[name]
        inputs = {
            option: folders / INPUT_FOLDERS.get(option, source)
            for option in command.inputs
        }
        return run(
            session, name, work_dir, *["--once"] if command.trigger else [], **inputs
        )

    def run_and_check(session, name: str) -> None:
        work_dir = folders / "work" / name
        session.conf.set("spark.sql.shuffle.partitions", "2")
        if name in UPSTREAM_JOBS:
            upstream_name, subdir = UPSTREAM_JOBS[name]
            run_command(session, upstream_name, work_dir / subdir)
        output = run_command(session, name, work_dir)
        n_rows = sum(
            pq.read_metadata(file).num_rows for file in output.rglob("*.parquet")
        )
        # No ad in these recordings is a hot key, so `ad_join_lanes` writes no rows.
        assert (n_rows > 0) == (name != "ad_join_lanes")
        if name in RESULT_TABLES:
            path = f"{output}/{RESULT_TABLES[name][0]}"
            keys = RESULT_TABLES[name][1]
            table = keys and UpsertTable(session, path, keys=keys)
            output_df = table.read() if table else session.read.parquet(path)
            columns, expected = run_sql(folders, SQL_STATEMENTS[name])
            assert_same_rows(collect_sorted_rows(output_df, *columns), expected)

    with side_by_side(request, spark, run_and_check) as futures:
        yield futures


@pytest.mark.parametrize("name", COMMANDS)
def test_command_writes_its_tables(runs, name):
    runs[name].result()


@pytest.mark.parametrize(
    ("command", "source", "table", "flags"),
    [
        ("click_log_stream_ingest", "click_log_lines", "clicks", ["--once"]),
        ("click_log_batch_report", "click_log_lines", "report", []),
        ("session_counts", "session_lines", "sessions", []),
    ],
)
def test_file_source_output_matches_reference_sql(
    spark, folders, tmp_path, command, source, table, flags
):
    output = run(spark, command, tmp_path, *flags, source=folders / source)
    output_df = spark.read.parquet(f"{output}/{table}")
    assert collect_sorted_rows(output_df) == sql_rows(folders, SQL_STATEMENTS[command])


def test_window_options(spark, inbox, tmp_path):
    source = inbox("word_messages")
    source.add(word("12:40", "fern"))
    flags = "--once", "--window=1 hour", "--slide=30 minutes"
    output = run(spark, "word_sliding_counts", tmp_path, *flags, source=source.folder)
    counts = UpsertTable(spark, f"{output}/counts", keys=["window_start", "word"])
    assert collect_sorted_rows(counts.read()) == [
        (at("12:00"), at("13:00"), "fern", 1),
        (at("12:30"), at("13:30"), "fern", 1),
    ]


def test_reads_text_files_as_messages_and_as_lines(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/words.csv").write_text(f"{word('12:01', 'fern')}\n\n" * 2)
    source = f"{tmp_path}/lines?format=text"

    output = run(
        spark, "word_tumbling_counts", tmp_path / "windows", "--once", source=source
    )
    counts = UpsertTable(spark, f"{output}/counts", keys=["window_start", "word"])
    assert collect_sorted_rows(counts.read()) == [(at("12:00"), at("12:10"), "fern", 2)]

    output = run(
        spark, "running_word_count", tmp_path / "running", "--once", source=source
    )
    counts = SnapshotTable(spark, f"{output}/counts")
    assert collect_sorted_rows(counts.read()) == [
        ("", 2),
        ("12:01:00,fern", 2),
        ("2025-03-06", 2),
    ]

    with pytest.raises(ValueError, match="got csv"):
        run(
            spark, "running_word_count", tmp_path, source=f"{tmp_path}/lines?format=csv"
        )


def test_enriches_events_from_json_user_file(spark, inbox, tmp_path):
    source = inbox("device_messages")
    source.add(device_payload("u1", "12:00"), device_payload("stranger", "12:00"))
    # This user record is synthetic.
    (tmp_path / "users.json").write_text(
        "{'id': 'u1', 'name': 'Ann', 'location': 'North'}\n"
    )
    inputs = {"source": source.folder, "users": f"{tmp_path}/users.json?format=json"}
    output = run(spark, "device_user_left_join", tmp_path, "--once", **inputs)
    enriched_df = AppendTable(spark, f"{output}/enriched").read()
    assert collect_sorted_rows(enriched_df, "user_id", "user_location") == [
        ("stranger", None),
        ("u1", "North"),
    ]


def test_routes_between_kafka_topics_with_stubbed_connector(
    spark, tmp_path, monkeypatch
):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    record = (b"h1", b'{"DeptName": "DC", "Id": "h1"}', 0, 7, at("12:00"))
    create_df(spark, [record], schema).write.parquet(f"{tmp_path}/received")
    reader_format = DataStreamReader.format
    writer_format = DataStreamWriter.format

    def stub_reader_format(reader, name):
        assert name == "kafka"
        return (
            reader_format(reader, "parquet")
            .schema(schema)
            .option("path", f"{tmp_path}/received")
        )

    def stub_writer_format(writer, name):
        assert name == "kafka"
        return writer_format(writer, "parquet").option("path", f"{tmp_path}/sent")

    monkeypatch.setattr(DataStreamReader, "format", stub_reader_format)
    monkeypatch.setattr(DataStreamWriter, "format", stub_writer_format)
    flags = "--once", "--broker=example.invalid:9092"
    run(
        spark,
        "hero_department_routing",
        tmp_path,
        *flags,
        source="kafka://example.invalid:9092/h",
    )
    sent_df = spark.read.parquet(f"{tmp_path}/sent")
    assert sent_df.dtypes == [
        ("topic", "string"),
        ("key", "string"),
        ("value", "binary"),
    ]
    assert collect_sorted_rows(sent_df) == [
        ("DC_heroes", "h1", b'{"Id":"h1","DeptName":"DC"}')
    ]


def test_console_run_does_not_write_output_or_advance_checkpoint(
    spark, inbox, tmp_path
):
    source = inbox("counter_ticks")
    source.add_rows((4, at("12:00")))
    run_args = spark, "tick_derived_columns", tmp_path, "--once"
    assert not run(*run_args, "--console", source=source.folder).exists()
    ticks = AppendTable(spark, f"{run(*run_args, source=source.folder)}/ticks")
    assert collect_sorted_rows(ticks.read()) == [(4, at("12:00"), 8, 12)]


def test_rate_source_job_stops_after_timeout(spark, tmp_path):
    session = spark.newSession()
    run(session, "tick_fanout", tmp_path, "--stop-after=2 seconds", source="rate://5")
    assert session.streams.active == []
    assert {entry.name for entry in (tmp_path / "checkpoint").iterdir()} == {
        "doubles",
        "triples",
    }


def test_query_command_prints_schema_and_rows(spark, folders, capsys):
    argv = ["query", "hero_schema_conformance", f"--data={folders}"]
    args = build_parser().parse_args(argv)
    args.run(spark, args)
    stdout = capsys.readouterr().out
    assert "n_mistyped: long" in stdout
    assert "YearOfAdmission" in stdout


def test_batch_job_previews_first_rows_and_writes_all_rows(
    spark, folders, tmp_path, capsys
):
    output = run(
        spark, "session_counts", tmp_path, "--show=2", source=folders / "session_lines"
    )
    stdout = capsys.readouterr().out
    assert "session_start: timestamp" in stdout
    assert "only showing top 2 rows" in stdout
    assert spark.read.parquet(f"{output}/sessions").count() > 2


def test_stream_resumes_after_changelog_compaction(spark, inbox, tmp_path, capsys):
    source = inbox("text_lines")
    changelog = UpsertTable(spark, f"{tmp_path}/output/changes", keys=["word"])
    for day, line in enumerate(["a b", "a", "c", "a"]):
        if day == 3:
            args = build_parser().parse_args(["compact", changelog.folder.path])
            args.run(spark, args)
        source.add_rows((at("12:00", day), line))
        run(spark, "word_count_changelog", tmp_path, "--once", source=source.folder)
    assert f"{changelog.folder.path}/batch_id=0\n" in capsys.readouterr().out
    assert collect_sorted_rows(changelog.history(), "word", "n") == [
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]
