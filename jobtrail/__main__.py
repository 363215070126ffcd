"""Run one report or job from the command line: ``python -m jobtrail JOB --input DIR``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from jobtrail.catalog import JOBS
from jobtrail.sources.outputs import Outputs
from jobtrail.streaming.runner import StreamOptions

_CONVERTERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    int | None: int,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    timedelta | None: lambda seconds: timedelta(seconds=float(seconds)),
}


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:28}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="jobtrail",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", help="the folder to write to; without it, rows are shown"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job or a stream option; durations are in seconds",
    )
    return parser


def _parse_job_parameters(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into the job's keyword arguments."""
    job_hints = typing.get_type_hints(job)
    stream_hints = (
        typing.get_type_hints(StreamOptions) if "options" in job_hints else {}
    )
    param_types = {
        name: hint
        for name, hint in (job_hints | stream_hints).items()
        if hint in _CONVERTERS
    }
    param_types.pop("input_dir")
    param_types.pop("output_dir", None)
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in param_types:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has {sorted(param_types)}"
            )
        kwargs[name] = _CONVERTERS[param_types[name]](raw_value)
    if stream_hints:
        options = {name: kwargs.pop(name) for name in stream_hints if name in kwargs}
        kwargs["options"] = StreamOptions(**options)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job. Reports that do not write their own output are saved to ``OUTPUT/JOB``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        parameters = _parse_job_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName(f"jobtrail {args.job}").getOrCreate()
    if args.output is None:
        job(spark, args.input, **parameters).show(truncate=60)
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, args.input, output_dir=args.output, **parameters)
    else:
        outputs = Outputs.of(spark, args.job, args.input, args.output)
        outputs.table(args.job, job(spark, args.input, **parameters))


if __name__ == "__main__":
    main()
