"""Command line: list the jobs, run one over a folder of landed tables, or start a stream.

    python -m tallywind list
    python -m tallywind run window_sum_per_key /data/tables --output /out/counts
    python -m tallywind run top_words /data/tables --show 20
    python -m tallywind stream records_to_sharded_files --topic /topics/votes --output-path /archive \\
        --window-size-minutes 2 --num-shards 3 --no-available-now

A job to run is any ``<name>_from_tables(spark, tables_dir)`` function of the batch or
streaming modules. Its result is written as Parquet to ``--output`` or printed. A stream takes
every parameter of its function as an option; ``stream JOB --help`` lists them.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tallywind.plans import archive, feed, language, mentions, titles, votes, wordcount
from tallywind.session import build_session
from tallywind.streaming import jobs as stream_jobs
from tallywind.streaming import trending

SUFFIX = "_from_tables"
# Readers that share the suffix but only load a table.
READERS = {"lines", "titles", "votes", "feed", "responses"}
MODULES = (wordcount, titles, votes, feed, language, mentions, archive, stream_jobs, trending)
STREAMS = (stream_jobs.windowed_wordcount_to_table, stream_jobs.windowed_wordcount_to_files,
           stream_jobs.emit_on_window_close, trending.title_words_trending, stream_jobs.vote_tally_per_window,
           stream_jobs.records_to_window_files, stream_jobs.records_to_sharded_files, stream_jobs.records_to_table,
           stream_jobs.vote_tally, stream_jobs.message_stream_scan, stream_jobs.feed_to_table,
           stream_jobs.tracked_posts_to_table)


def available_jobs() -> dict[str, Callable]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            base = name[: -len(SUFFIX)]
            if name.endswith(SUFFIX) and fn.__module__ == module.__name__ and base not in READERS:
                found[base] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn: Callable) -> str:
    """First docstring line of the job, or of the function it wraps."""
    for module in MODULES:
        target = getattr(module, name, None)
        if callable(target) and inspect.getdoc(target):
            return inspect.getdoc(target).splitlines()[0]
    doc = inspect.getdoc(fn)
    return doc.splitlines()[0] if doc else ""


def add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """An option for every parameter of a streaming job that text can give."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        default = parameter.default
        option = {"required": True} if default is parameter.empty else {"default": default}
        if isinstance(default, bool):
            option["action"] = argparse.BooleanOptionalAction
        elif isinstance(default, (int, float)):
            option["type"] = float if "float" in str(parameter.annotation) else int
        elif isinstance(default, tuple):
            option["nargs"] = "+"
        elif default not in (None, parameter.empty):
            continue
        parser.add_argument(f"--{name.replace('_', '-')}", help=" ", **option)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallywind", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of landed tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    stream = sub.add_parser("stream", help="start a streaming job")
    stream.add_argument("--master", help="Spark master, when not set by spark-submit")
    kinds = stream.add_subparsers(dest="job", required=True)
    for job in STREAMS:
        add_options(kinds.add_parser(job.__name__, help=describe(job.__name__, job),
                                     formatter_class=argparse.ArgumentDefaultsHelpFormatter), job)
    args = parser.parse_args(argv)

    if args.command == "stream":
        options = {k: v for k, v in vars(args).items() if k not in ("command", "job", "master")}
        started = next(j for j in STREAMS if j.__name__ == args.job)(
            build_session(f"tallywind-{args.job}", master=args.master), **options)
        getattr(started, "query", started).awaitTermination()
        return 0
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:34s} {describe(name, fn)}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m tallywind list'", file=sys.stderr)
        return 2
    spark = build_session(f"tallywind-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
