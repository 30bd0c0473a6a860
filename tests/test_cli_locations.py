"""Smoke tests that each CLI command runs and writes to its output path. The underlying logic is tested elsewhere."""

import shlex
import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from dockpulse.cli import main
from dockpulse.plans import inputs
from dockpulse.sources.tables import table_path

# Maps each command to its options and the subdirectory of {out} that it writes rows to.
_COMMANDS = {
    "ingest": (
        "--responses {api_responses} --topics {out} --history {out}-history",
        "topic=rejected",
    ),
    "update-catalog": ("--tables {tables} --catalog {out}", ""),
    "compact-history": ("--history {daily} --output {out}", "report"),
    "train": (
        "--history {daily} --format daily --trees 2 --model {out}-model --scored {out}",
        "",
    ),
    "tune": ("--history {usage_history} --format parquet --model {out}", "fill_values"),
    "train-cities": (
        "--history {usage_history} --format parquet --models {out}",
        "coefficients",
    ),
    "advise": (
        "--model {model} --tables {tables} --lowest 30 --highest 60 --output {out}",
        "moves",
    ),
    "check-model": ("--model {model} --tables {tables} --output {out}", ""),
    "stream-publish": ("--responses {api_responses} --topics {out} {once}", ""),
    "stream-utilisation": ("--tables {tables} --output {out} {once}", ""),
    "stream-rates": ("--tables {tables} --output {out} {once}", ""),
    "stream-deduplicate": ("--tables {tables} --output {out} {once}", ""),
    "stream-stations": ("--tables {tables} --table {out} {once}", ""),
    "stream-correlation": ("--history {daily} --table {out} {once}", ""),
    "stream-answers": (
        "--model {model} --requests {prediction_requests} --output {out} {once}",
        "",
    ),
    "stream-forecast": ("--model {model} --tables {tables} --output {out} {once}", ""),
}


@pytest.fixture(scope="module")
def places(spark, small_tables, model, tmp_path_factory) -> dict[str, str]:
    """Prepare the commands' inputs and return their paths. Streaming sources must be directories."""
    table_names = ("api_responses", "prediction_requests", "usage_history")
    input_dirs = {
        name: str(tmp_path_factory.mktemp(name)) for name in (*table_names, "model")
    }
    for name in table_names:
        shutil.copy(table_path(small_tables, name), input_dirs[name])
    model.save(spark, input_dirs["model"])
    return input_dirs | {
        "tables": small_tables,
        "daily": inputs.restore_daily_folders(spark, small_tables),
    }


@pytest.fixture(scope="module")
def outputs(places, tmp_path_factory) -> dict[str, Future]:
    """Return a future for each command's output path. Commands run concurrently because each leaves most cores idle."""

    def run_command(name: str, work_dir: Path) -> Path:
        options = _COMMANDS[name][0].format(
            **places, out=work_dir / "out", once=f"--checkpoint {work_dir}/run --once"
        )
        main([name, *shlex.split(options)])
        return work_dir / "out"

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_command, name, tmp_path_factory.mktemp(name))
            for name in _COMMANDS
        }


@pytest.mark.parametrize("name", _COMMANDS)
def test_command_writes_to_output_path(spark, outputs, name):
    output_path = outputs[name].result() / _COMMANDS[name][1]
    assert not spark.read.parquet(str(output_path), recursiveFileLookup=True).isEmpty()
