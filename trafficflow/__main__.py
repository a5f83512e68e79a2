"""Command line: ``python -m trafficflow replay ...`` and ``python -m trafficflow consume ...``.

Both also run under ``spark-submit``. A topic is a folder of message files, or a Kafka
topic when ``--brokers`` is given, which needs Spark's Kafka connector.
"""

from __future__ import annotations

import argparse

from trafficflow import sources
from trafficflow.session import build_session
from trafficflow.streaming.consumer import await_queries, start_consumer
from trafficflow.streaming.replay import DEFAULT_TOPIC, paced_replay


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trafficflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    replay = jobs.add_parser("replay", help="publish a trajectory log, one time step per release")
    replay.add_argument("--trajectories", required=True, help="Parquet trajectory log")
    replay.add_argument("--staging", required=True, help="new folder for the messages by step")
    replay.add_argument("--ledger", help="folder that records released steps; needed for Kafka")
    replay.add_argument("--pause", type=float, default=1.0, help="seconds between releases")
    replay.add_argument("--first-step", type=int)
    replay.add_argument("--last-step", type=int)
    replay.add_argument("--resume", action="store_true", help="go on with the messages staged before")

    consume = jobs.add_parser("consume", help="archive messages and keep link statistics until a query ends")
    consume.add_argument("--archive", required=True, help="folder of the raw archive")
    consume.add_argument("--statistics", required=True, help="folder of the statistics changelog")
    consume.add_argument("--checkpoints", required=True, help="folder of the queries' checkpoints")
    consume.add_argument("--starting-offsets", default="latest", help="where a first run starts in Kafka")
    consume.add_argument("--available-now", action="store_true", help="stop after what the topic holds now")
    for name in ("archive", "statistics"):
        consume.add_argument(f"--{name}-format", default="parquet", help="Spark format, for example mongodb")
        consume.add_argument(f"--{name}-option", action="append", default=[], metavar="KEY=VALUE")

    for job in (replay, consume):
        job.add_argument("--topic", default=DEFAULT_TOPIC, help="topic name")
        place = job.add_mutually_exclusive_group(required=True)
        place.add_argument("--topic-folder", help="folder that serves as the topic")
        place.add_argument("--brokers", help="Kafka bootstrap servers")
    return parser


def replay(spark, args) -> None:
    kafka = {"kafka.bootstrap.servers": args.brokers, "topic": args.topic} if args.brokers else None
    released = paced_replay(
        spark, sources.read_trajectories(spark, args.trajectories), args.staging, topic_path=args.topic_folder,
        kafka_options=kafka, ledger_path=args.ledger, pause=args.pause, first_step=args.first_step,
        last_step=args.last_step, topic=args.topic, restage=not args.resume)
    print(f"released {released} steps")


def consume(spark, args) -> None:
    if args.brokers:
        messages = sources.message_stream(
            spark, fmt="kafka", starting_offsets=args.starting_offsets,
            options={"kafka.bootstrap.servers": args.brokers, "subscribe": args.topic})
    else:
        messages = sources.message_stream(spark, args.topic_folder)
    queries = start_consumer(
        spark, messages, args.archive, args.statistics, args.checkpoints,
        trigger={"availableNow": True} if args.available_now else None,
        archive_fmt=args.archive_format, archive_options=_options(args.archive_option),
        changelog_fmt=args.statistics_format, changelog_options=_options(args.statistics_option))
    await_queries(spark, queries, any_end=not args.available_now)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(master=args.master)
    {"replay": replay, "consume": consume}[args.job](spark, args)


if __name__ == "__main__":
    main()
