"""Long-lived commands: archive a topic until told to stop, and publish live bars.

    python -m tickvault.service archive --servers BROKER --topic TOPIC --target URI [--json-prefix P] [--parquet-prefix P]
    python -m tickvault.service publish --pages PARQUET --run FOLDER --topic-folder FOLDER --url TEMPLATE

``archive`` reads a folder of topic files instead of a broker with ``--folder``.
It stops after the current batch on SIGTERM or SIGINT and prints one line for
each batch.  ``publish`` takes the listing pages as a table and asks the URL for
each symbol (``{symbol}`` in the template); run it again with the same run
folder to finish what failed.
"""

from __future__ import annotations

import argparse
import signal
import sys
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickvault.plans import publish
from tickvault.session import build_session, join_path
from tickvault.sources import live, topic as topic_source
from tickvault.streaming import archive


def keep_archiving(stream: DataFrame, target: archive.ArchiveTarget, checkpoint: str, stop: threading.Event,
                   report: Callable[[int, int], None] = lambda batch, rows: None, interval: str = "1 second") -> int:
    """Archive a stream until ``stop`` is set; returns the number of archived records.

    ``report`` gets each batch and its number of records.  The query ends
    between two batches, and a later start on the same checkpoint continues there.
    """
    query = archive.start_archive(stream, target, checkpoint, trigger={"processingTime": interval})
    name, last, total = f"archive-{target.consumer}", -1, 0
    while True:
        ended = not query.isActive or stop.wait(0.5)
        if ended:
            archive.stop_after_batch(query)
        for p in query.recentProgress:
            if p["batchId"] > last and p["numInputRows"]:
                rows = p["observedMetrics"][name]["rows"]
                last, total = p["batchId"], total + rows
                report(last, rows)
        if ended:
            break
    if query.exception():
        raise query.exception()
    return total


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    stop = threading.Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stop.set())
    stream = topic_source.file_stream(spark, args.folder) if args.folder else topic_source.kafka_stream(spark, args.servers, args.topic)
    target = archive.ArchiveTarget(args.target, args.consumer, args.json_prefix, args.parquet_prefix)
    checkpoint = args.checkpoint or join_path(args.target, "_checkpoints", args.consumer)
    total = keep_archiving(stream, target, checkpoint, stop, lambda batch, rows: print(f"batch {batch}: {rows} records", flush=True))
    print(f"stopped after {total} records", flush=True)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    fetch = live.chart_frames(live.http_chart_fetch(args.url))
    run = publish.LiveRun(args.run)
    publish.live_run(spark, spark.read.parquet(args.pages), run, args.topic_folder, fetch, pause_seconds=args.pause)
    for name in ("per_chunk", "missing_symbols", "failed_chunks"):
        print(name)
        spark.read.parquet(run.report(name)).show(100, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickvault.service")
    parser.add_argument("--master", default="local[*]")
    commands = parser.add_subparsers(dest="command", required=True)
    command = commands.add_parser("archive")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers")
    source.add_argument("--folder")
    command.add_argument("--topic", default="market-bars")
    command.add_argument("--target", required=True)
    command.add_argument("--consumer", default="archive")
    command.add_argument("--checkpoint")
    command.add_argument("--json-prefix", default="json")
    command.add_argument("--parquet-prefix", default="parquet")
    command.set_defaults(run_command=_archive)
    command = commands.add_parser("publish")
    command.add_argument("--pages", required=True)
    command.add_argument("--run", required=True)
    command.add_argument("--topic-folder", required=True)
    command.add_argument("--url", required=True)
    command.add_argument("--pause", type=float, default=0.0)
    command.set_defaults(run_command=_publish)
    args = parser.parse_args(argv)
    args.run_command(build_session(args.master), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
