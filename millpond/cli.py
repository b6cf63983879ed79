"""Run the jobs, the experiments and the ready-made queries from the command line."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import fields

from millpond import commands
from millpond.functions.routes import Route
from millpond.plans.settings import InvalidSettings, JobSettings
from millpond.queries.catalog import QUERIES
from millpond.queries.standard import DAY_MS, KEY_CAPACITY
from millpond.session import build_session
from millpond.sources.tables import SCHEMAS


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_JOB = JobSettings()
_PAIRS = {
    "type": key_and_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}

_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "the folder of log tables"},
    "--work": {
        "required": True,
        "help": "a shared folder for the job's checkpoints and tables",
    },
    "--follow": {
        "action": "store_true",
        "help": "wait for more input instead of ending",
    },
    "--output": {
        "help": "a new folder for the result, of which otherwise the first rows are shown"
    },
    "--table": {
        "required": True,
        "choices": SCHEMAS,
        "metavar": "TABLE",
        "help": "the name of a log table",
    },
    "--rps": {"type": int, "help": "the most rows to take in per second"},
    "--statesize": {
        "type": int,
        "default": _JOB.statesize,
        "help": "the state budget in units of 1024 entries",
    },
    "--stateratio": {
        "default": _JOB.stateratio,
        "help": "the five stages' percentages of the state budget",
    },
    "--restore": {
        "metavar": "PATH",
        "help": "a table of saved buffers for the first start to begin from",
    },
    "--parallelism": {
        "type": int,
        "default": _JOB.parallelism,
        "help": "the number of partitions",
    },
    "--topic": {"default": _JOB.topic, "help": "the topic of the records"},
    "--sink": {
        "metavar": "FORMAT",
        "help": "a format such as kafka or noop, instead of Parquet under --work",
    },
    "--sink-option": {**_PAIRS, "help": "an option of that format"},
}
_STREAM = ["--work", "--follow"]
_LOAD = ["--rps", "--statesize", "--stateratio", "--restore"]
_SINK = ["--topic", "--sink", "--sink-option"]


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return
    try:
        given = {
            field.name: getattr(args, field.name)
            for field in fields(JobSettings)
            if field.name in args
        }
        args.settings = JobSettings(**given)
        result = args.run(
            build_session(f"millpond {args.command}", args.master, dict(args.conf)),
            args,
        )
    except InvalidSettings as error:
        parser.error(str(error))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="millpond", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", **_PAIRS, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the ready-made queries.")

    def add(run: Callable, *shared_options: str) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=run)
        for flag in shared_options:
            command.add_argument(flag, **_SHARED_OPTIONS[flag])
        return command

    query = add(commands.query, "--data", "--output")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those that `list` shows"
    )

    sequenced = add(
        commands.sequenced, "--data", *_STREAM, *_LOAD, *_SINK, "--parallelism"
    )
    sequenced.add_argument(
        "--sg", type=int, default=_JOB.sg, help="1: two snapshot regions, 2: three"
    )
    sequenced.add_argument(
        "--sink-clock-ms", type=int, help="replay history against this fixed time"
    )

    add(commands.keyed, "--data", *_STREAM, *_LOAD)
    add(commands.text, "--data", *_STREAM, *_SINK)
    add(commands.replay, "--data", "--table", "--work", "--rps")

    monitor = add(commands.monitor, "--data", *_STREAM, "--output")
    monitor.add_argument(
        "view", choices=["windows", "spikes", "timeouts", "deliveries", "frontier"]
    )
    monitor.add_argument(
        "--window-ms", type=int, default=30_000, help="the length of a window"
    )
    monitor.add_argument(
        "--slide-ms",
        type=int,
        default=10_000,
        help="the time between the starts of windows",
    )
    monitor.add_argument(
        "--slow-ms",
        type=int,
        default=1_000,
        help="the latency above which a record is in a spike",
    )
    monitor.add_argument(
        "--quiet-ms",
        type=int,
        default=2_000,
        help="the time without such a record that ends one",
    )
    monitor.add_argument(
        "--timeout-ms",
        type=int,
        default=5_000,
        help="the time that an emission has to be published",
    )

    route = add(commands.route, "--data", "--table", "--work", "--parallelism")
    route.add_argument("by", choices=[rule.value for rule in Route])
    route.add_argument(
        "--column", default="seq", help="the column that decides a row's partition"
    )

    add(commands.ingest, "--data", "--work")
    add(commands.registry, "--data", "--work").add_argument(
        "step", choices=["merge", "prune"]
    )

    loads = add(commands.loads, "--data", "--work", "--output")
    loads.add_argument(
        "--capacity", type=int, default=KEY_CAPACITY, help="the events to keep per key"
    )
    loads.add_argument(
        "--period-ms",
        type=int,
        default=7 * DAY_MS,
        help="the stretch of time that makes one load",
    )

    experiment = add(
        commands.experiment, "--data", "--output", "--stateratio", "--parallelism"
    )
    experiment.add_argument("kind", choices=["recovery", "rate"])
    experiment.add_argument(
        "--statesizes",
        type=int,
        nargs="+",
        default=[0, 20],
        help="the state budgets to try",
    )
    experiment.add_argument(
        "--slices",
        type=int,
        default=32,
        help="the steps in which the log is fed to the job",
    )
    experiment.add_argument(
        "--feed-s", type=float, default=60, help="the least length of a recovery trial"
    )
    return parser
