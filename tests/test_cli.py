"""End-to-end CLI tests, from argument parsing to output files."""

import inspect
import json
import shlex

import pytest

from paywarden import cli, schemas
from paywarden.commands import COMMANDS
from paywarden.operators.evaluation import summarise_risk_bands
from paywarden.operators.scoring import score
from paywarden.sources import lake
from paywarden.sources.snapshot import read_table
from tests.builders import list_data_files, record
from tests.comparing import collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda job_name, settings: spark)
    return lambda *args: cli.main(shlex.split(" ".join(args)))


def test_help_shows_docstring_for_every_command(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.__name__.replace("_", "-"), "--help"])
        assert inspect.getdoc(command)[:30] in capsys.readouterr().out


def test_lake_pipeline_end_to_end(spark, run, awkward_dir, tmp_path):
    stream_path = tmp_path / "stream"
    raw_path = tmp_path / "lake/transactions"
    processed_path = tmp_path / "processed"
    features_path = tmp_path / "features"
    run(
        f"publish --source-table {awkward_dir}/processed_history.parquet --sink {stream_path}"
    )
    run(f"land --source {stream_path} --target-path {tmp_path}/lake --once")
    run(
        "clean --job-name nightly --source-database cli --source-table raw",
        f"--source-path {raw_path} --target-path {processed_path}",
    )
    run(
        f"register --database cli --table processed --area processed --path {processed_path}"
    )
    run(
        "score --job-name nightly --source-database cli --source-table processed",
        f"--target-path {features_path}",
    )
    run(f"run-lake --source {stream_path} --lake-path {tmp_path}/whole")
    published_df = read_table(spark, awkward_dir, "processed_history")
    expected_df = score(published_df).drop("year", "month", "day")
    for path in (features_path, tmp_path / "whole/features"):
        assert collect_rows(
            lake.read_features(spark, str(path)), *expected_df.columns
        ) == collect_rows(expected_df)
    for name in ("velocity_features", "risk_band_summary"):
        run(
            f"query --data-dir {tmp_path}/whole --name {name} --target-path {tmp_path}/{name}"
        )
    assert (
        spark.read.parquet(f"{tmp_path}/velocity_features").count()
        == expected_df.count()
    )
    risk_bands_df = spark.read.parquet(f"{tmp_path}/risk_band_summary")
    assert collect_rows(risk_bands_df) == collect_rows(
        summarise_risk_bands(expected_df)
    )

    run(f"compact --source-path {raw_path} --target-path {tmp_path}/compacted")
    run(f"merge --raw-path {tmp_path}/compacted --processed-path {tmp_path}/merged")
    run(f"follow-raw --raw-path {raw_path} --processed-path {tmp_path}/followed --once")
    cleaned_rows = collect_rows(lake.read_processed(spark, str(processed_path)))
    for name in ("merged", "followed"):
        assert (
            collect_rows(lake.read_processed(spark, f"{tmp_path}/{name}"))
            == cleaned_rows
        )

    run(
        f"backfill --processed-path {processed_path} --features-path {features_path}",
        "--first-day 2000-01-01 --last-day 2999-01-01 --high-amount 1e9",
    )
    for target_path in (features_path, tmp_path / "refreshed"):
        run(f"refresh --processed-path {processed_path} --features-path {target_path}")
    assert (
        lake.read_features(spark, str(features_path))
        .filter("high_amount_flag = 1")
        .isEmpty()
    )
    assert collect_rows(
        lake.read_features(spark, str(target_path)), *expected_df.columns
    ) == collect_rows(expected_df)
    run(
        f"screen-replays --raw-path {raw_path} --processed-path {processed_path}",
        f"--filter-path {tmp_path}/ids --target-path {tmp_path}/replays",
    )
    assert set(
        collect_rows(spark.read.parquet(f"{tmp_path}/replays"), "maybe_seen")
    ) == {(True,)}
    run(f"quarantine --raw-path {raw_path} --target-path {tmp_path}/quarantine")
    run(
        f"summarise --raw-path {raw_path} --summary-path {tmp_path}/summary --first-day 2000-01-01"
    )
    assert list_data_files(tmp_path / "quarantine/reason=unreadable_time")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/summary"), "row_count") == [
        (400,)
    ]


def test_master_data_and_batch_validation_commands(
    spark, run, awkward_dir, tmp_path, capsys
):
    export_path = tmp_path / "csv"
    loaded_path = tmp_path / "loaded"
    batches_path = tmp_path / "batches"
    batches_path.mkdir()
    (batches_path / "good.json").write_text(json.dumps([record("a")]))
    (batches_path / "bad.json").write_text(
        json.dumps([record("b", customer_id="nobody")])
    )
    run(f"export-masters --masters-path {awkward_dir} --target-path {export_path}")
    run(f"load-masters --files-path {export_path} --target-path {loaded_path}")
    run(f"update-customers --files-path {export_path} --table-path {tmp_path}/current")
    assert spark.read.parquet(f"{tmp_path}/current").count() == 11
    master_args = (
        f"--{name}-path {export_path}/{name}" for name in schemas.MASTER_SCHEMAS
    )
    run(f"validate --batches-path {batches_path}", *master_args)
    assert "FAIL" in capsys.readouterr().out
    run(
        f"gate --batches-path {batches_path} --masters-path {loaded_path} --target-path {tmp_path}/gate"
    )
    verdicts = collect_rows(
        spark.read.parquet(f"{tmp_path}/gate/verdicts"), "file_name", "verdict"
    )
    assert verdicts == [("bad.json", "FAIL"), ("good.json", "PASS")]


def test_training_and_streaming_commands(spark, run, awkward_dir, tmp_path, capsys):
    run(
        f"train --processed-path {awkward_dir}/processed_history.parquet",
        f"--cutoff 2025-11-30T00:00Z --run-path {tmp_path}/run",
    )
    assert "roc_auc" in capsys.readouterr().out
    run(
        f"explain-alerts --processed-path {awkward_dir}/processed_history.parquet",
        f"--model-path {tmp_path}/run/model --target-path {tmp_path}/reasons",
    )
    assert "main_reason" in spark.read.parquet(f"{tmp_path}/reasons").columns
    path_args = f"--processed-path {awkward_dir}/processed_history.parquet --tables-path {tmp_path}/t"
    run("calibrate", path_args)
    run("score-calibrated", path_args, f"--target-path {tmp_path}/scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 380
    stream_commands = {
        "model": f"stream-model --model-path {tmp_path}/run/model",
        "checks": f"stream-checks --masters-path {awkward_dir}",
        "errors": "stream --job route-errors",
    }
    for name, command in stream_commands.items():
        source_path = f"{awkward_dir}/stream_records.parquet"
        run(command, f"--source {source_path} --target-path {tmp_path}/{name} --once")
        assert list_data_files(tmp_path / name)


def test_query_command_lists_shows_and_writes_queries(
    spark, run, awkward_dir, tmp_path, capsys
):
    run(f"query --data-dir {awkward_dir}")
    assert "risk_band_summary" in capsys.readouterr().out
    run(f"query --data-dir {awkward_dir} --name risk_band_summary")
    assert "MEDIUM" in capsys.readouterr().out
    run(f"query --data-dir {awkward_dir} --name stage_counts --target-path {tmp_path}")
    assert spark.read.parquet(str(tmp_path)).count() == 9
    with pytest.raises(SystemExit, match="no query"):
        run(f"query --data-dir {awkward_dir} --name nonsense")


@pytest.mark.parametrize(
    "command",
    [
        "clean --job-name x --source-database cli --source-table typo --source-path",
        "land --once --source",
    ],
)
def test_missing_source_raises_and_leaves_target_unchanged(run, tmp_path, command):
    (tmp_path / "target").mkdir()
    (tmp_path / "target/kept").touch()
    with pytest.raises(FileNotFoundError):
        run(command, f"{tmp_path}/typo --target-path {tmp_path}/target")
    assert list_data_files(tmp_path) == [tmp_path / "target/kept"]
