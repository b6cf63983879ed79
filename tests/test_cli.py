from unittest.mock import patch

import pytest

from millpond import cli, commands
from millpond.plans.settings import JobSettings
from millpond.queries.catalog import QUERIES
from millpond.streaming.keyed_buffers import KeyedBuffers
from tests.support import to_multiset, write_log


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_log(
        tmp_path / "log",
        source_events=[(1, seq, 0, "x", 936) for seq in range(4)],
        keyed_events=[(1, 7, "x", 0), (2, None, "y", 0)],
        saved_key_state=[(7, "stateful1", ["saved"])],
        topic_records=[(1, "test", 0, 0, 1000, "0,6.4E-5")],
        text_messages=[("hello",), (None,)],
    )


def test_sequenced_job_respects_rate_limit(spark, data_dir, work_dir):
    options = "--topic lat --sg 1 --rps 2 --statesize 5 --sink-clock-ms 1000".split()
    cli.main(["sequenced", "--data", data_dir, "--work", work_dir, *options])
    published = spark.read.parquet(f"{work_dir}/topic")
    assert to_multiset(published, "topic", "value") == {
        ("lat", f"{seq},6.4E-5"): 1 for seq in range(4)
    }
    journal = spark.read.parquet(f"{work_dir}/journal/*")
    assert list(
        to_multiset(journal.selectExpr("released_ms div 1000 as second")).values()
    ) == [2, 2]


def test_keyed_job_restores_saved_buffers(spark, data_dir, work_dir):
    restore_args = ["--restore", f"{data_dir}/saved_key_state.parquet"]
    cli.main(
        [
            "keyed",
            "--data",
            data_dir,
            "--work",
            work_dir,
            "--statesize",
            "5",
            *restore_args,
        ]
    )
    entries = KeyedBuffers(
        spark, f"{work_dir}/buffers", JobSettings(statesize=5).stages
    ).entries()
    assert to_multiset(entries, "event_key", "event_id", "payload") == {
        (7, 1, "x"): 5,
        (7, None, "saved"): 1,
    }


def test_text_job_writes_to_configured_sink(spark, data_dir, work_dir):
    sink_args = ["--sink", "json", "--sink-option", f"path={work_dir}/out"]
    cli.main(["text", "--data", data_dir, "--work", work_dir, *sink_args])
    assert spark.read.json(f"{work_dir}/out").collect() == [("test", "hello")]


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("monitor windows --window-ms 20 --slide-ms 10", 2),
        ("monitor spikes --slow-ms 63", 1),
        ("monitor timeouts", 4),
        ("monitor deliveries", 1),
        ("monitor frontier", 1),
        ("loads --capacity 1", 1),
    ],
)
def test_commands_write_result_to_output_path(
    spark, data_dir, work_dir, tmp_path, command, rows
):
    cli.main(
        [
            *command.split(),
            "--data",
            data_dir,
            "--work",
            work_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


@pytest.mark.parametrize(
    ("command", "folders", "rows"),
    [
        ("replay --table text_messages", "table/added_*", 2),
        ("route block --table source_events --parallelism 2", "partition_no=1", 2),
        ("ingest", "records", 1),
        ("registry merge", "entries/added_1", 4),
        ("registry prune", "entries/full_1", 0),
    ],
)
def test_commands_write_to_work_dir(spark, data_dir, work_dir, command, folders, rows):
    cli.main([*command.split(), "--data", data_dir, "--work", work_dir])
    assert spark.read.parquet(f"{work_dir}/{folders}").count() == rows


@pytest.mark.parametrize(
    ("kind", "function"), [("recovery", "measure_recovery"), ("rate", "search_rates")]
)
def test_experiment_grid_covers_all_region_modes_and_state_sizes(
    data_dir, kind, function
):
    with patch.object(commands, function) as experiment:
        cli.main(
            [
                "experiment",
                kind,
                "--data",
                data_dir,
                "--statesizes",
                "5",
                "50",
                "--parallelism",
                "3",
            ]
        )
    grid = [
        (settings.statesize, settings.sg, settings.parallelism)
        for settings in experiment.call_args.args[1]
    ]
    assert grid == [(statesize, sg, 3) for statesize in (5, 50) for sg in (0, 1, 2)]


def test_query_command_writes_result(spark, data_dir, work_dir):
    cli.main(["query", "last_n_keyed", "--data", data_dir, "--output", work_dir])
    assert spark.read.parquet(work_dir).collect() == [(7, 1, 1, "x")]


def test_list_command_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        description.endswith(".") for description in descriptions.values()
    )


@pytest.mark.parametrize("job", ["sequenced", "keyed"])
@pytest.mark.parametrize(
    "option",
    ["--stateratio=20,20", "--stateratio=a,b,c,d,e", "--statesize=-1", "--rps=fast"],
)
def test_invalid_settings_are_rejected_before_spark_starts(job, option):
    with patch.object(cli, "build_session") as build_session, pytest.raises(
        SystemExit, match="2"
    ):
        cli.main([job, "--data", "unused", "--work", "unused", option])
    build_session.assert_not_called()
