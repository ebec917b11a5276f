"""Run the live application, or any ready-made job over a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postpulse import settings
from postpulse.archive import FeedArchive, PostArchive
from postpulse.models.bayes import BayesModel, BayesScorer
from postpulse.operators.boards import to_json_payloads
from postpulse.operators.ordering import top_per_group
from postpulse.operators.scoring import LexiconScorer, Scorer
from postpulse.plans import catalog
from postpulse.session import build_session
from postpulse.sources.feed import read_feed_files, stream_feed_files
from postpulse.sources.folders import Folder
from postpulse.sources.lexicon import starter_lexicon
from postpulse.sources.receivers import http_receiver
from postpulse.sources.topics import FileTopics, KafkaTopics
from postpulse.streaming.application import (
    LEADERBOARDS_FOLDER,
    LAYERS_FOLDER,
    Application,
)
from postpulse.streaming.boards import BoardStore
from postpulse.streaming.map_layers import MapLayers
from postpulse.streaming.runner import Runner

_SHUTDOWN_GRACE_SECONDS = 5
_MAX_DISPLAYED_CELLS = 5


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, job in catalog.get_jobs().items():
            print(f"{name:26}{inspect.getdoc(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postpulse").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.command(build_session(args.local), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made job, and show or store its result."""
    job = catalog.get_jobs()[args.job]
    if args.workspace:
        if "workspace" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{args.job} stores nothing and takes no workspace; use --output"
            )
        job = partial(job, workspace=args.workspace)
    result = job(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a folder of feed files, and keep the boards and the map up to date."""
    refresh = timedelta(seconds=args.refresh_seconds)
    chosen = settings.Settings(
        fence=settings.Box(*args.fence) if args.fence else settings.CITY_FENCE,
        languages=tuple(args.languages),
        topics=settings.TopicNames(*args.topics),
        board=settings.BoardSpec(
            timedelta(seconds=args.window_seconds), refresh, args.board_size
        ),
        starting=args.starting,
        wire_format=args.wire_format,
        scored_text=args.scored_text,
    )
    workspace = Folder(spark, args.workspace)
    application = Application(
        Runner(workspace, None if args.once else refresh),
        (
            KafkaTopics(spark, args.kafka)
            if args.kafka
            else FileTopics(workspace / "topics")
        ),
        _build_scorer(spark, args),
        chosen,
        http_receiver(args.dashboard) if args.dashboard else None,
    )
    with _graceful_shutdown(spark):
        application.run(stream_feed_files(spark, args.feed) if args.feed else None)


def boards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stored boards of a live application as JSON."""
    store = BoardStore(Folder(spark, args.workspace) / LEADERBOARDS_FOLDER)
    for kind, payload in sorted(
        to_json_payloads(store.read()).take(len(settings.KINDS))
    ):
        print(settings.PANELS[kind], payload)


def mood(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the busiest cells of each map layer of a live application."""
    cells = MapLayers(Folder(spark, args.workspace) / LAYERS_FOLDER).read()
    busiest = top_per_group(
        cells, ["layer"], [F.desc("n"), "cell_x", "cell_y"], _MAX_DISPLAYED_CELLS
    )
    busiest.sort("layer", "rank").select(
        "layer", "cell_x", "cell_y", "n", "mean_polarity"
    ).show()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load stored feed files into an archive and a quarantine."""
    FeedArchive(Folder(spark, args.archive)).backfill(
        args.load, read_feed_files(spark, args.feed)
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a load of deliveries into an archive with one row per post."""
    PostArchive(Folder(spark, args.archive)).merge(
        args.load, spark.read.parquet(args.posts)
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the sentiment model on labelled reviews and store it."""
    BayesModel(Folder(spark, args.model)).train(spark.read.parquet(args.reviews))


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.model:
        return BayesScorer(BayesModel(Folder(spark, args.model)))
    lexicon = (
        spark.read.parquet(args.lexicon) if args.lexicon else starter_lexicon(spark)
    )
    return LexiconScorer(lexicon)


@contextmanager
def _graceful_shutdown(spark: SparkSession) -> Iterator[None]:
    """Let Ctrl-C and SIGTERM stop the streaming jobs, if possible between two batches."""

    def stop_all() -> None:
        for query in spark.streams.active:
            deadline = time.monotonic() + _SHUTDOWN_GRACE_SECONDS
            while query.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(0.02)
            query.stop()

    def handle(*_: object) -> None:
        # The main thread is interrupted inside a call to the JVM, so it cannot make another.
        threading.Thread(target=stop_all).start()

    before = {
        number: signal.signal(number, handle)
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. It puts the function to call into `command`."""
    parser = argparse.ArgumentParser("postpulse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run Spark on this machine"
    )
    parser.add_argument("--quiet", action="store_true", help="log no previews")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    def command(
        function: Callable[..., None], **required: str
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(function)
        subparser = commands.add_parser(
            function.__name__, help=about, description=about
        )
        subparser.set_defaults(command=function)
        for name, meaning in required.items():
            subparser.add_argument(f"--{name}", required=True, help=meaning)
        return subparser

    options = command(run, data="folder of Parquet tables")
    options.add_argument(
        "job", choices=catalog.get_jobs(), metavar="JOB", help="see `list`"
    )
    options.add_argument("--output", help="new folder for the result as Parquet")
    options.add_argument(
        "--workspace", help="folder in which the job keeps its state between runs"
    )
    _add_live_options(
        command(live, workspace="folder for checkpoints, state and outputs")
    )
    command(boards, workspace="workspace of the live application")
    command(mood, workspace="workspace of the live application")
    command(
        backfill, feed="feed files", archive="archive folder", load="name of this load"
    )
    command(
        merge,
        posts="Parquet deliveries",
        archive="archive folder",
        load="name of this load",
    )
    command(train, reviews="Parquet table of text and label", model="model folder")
    return parser


def _add_live_options(parser: argparse.ArgumentParser) -> None:
    default = settings.Settings()
    add = parser.add_argument
    add(
        "--feed",
        help="folder that feed files appear in; without it, others fill the post topics",
    )
    add("--once", action="store_true", help="work off what is there, then stop")
    add(
        "--kafka",
        metavar="SERVERS",
        help="keep the topics in Kafka, not in the workspace",
    )
    add("--dashboard", metavar="URL", help="push each board to this address")
    add("--fence", nargs=4, type=float, metavar=("WEST", "SOUTH", "EAST", "NORTH"))
    add("--languages", nargs="+", default=default.languages)
    add("--topics", nargs=3, default=(), metavar=("ALL", "POINTS", "SENTIMENT"))
    add("--window-seconds", type=float, default=default.board.length.total_seconds())
    add("--refresh-seconds", type=float, default=default.board.slide.total_seconds())
    add("--board-size", type=int, default=default.board.size)
    add("--starting", choices=settings.STARTING_POSITIONS, default=default.starting)
    add("--wire-format", choices=settings.WIRE_FORMATS, default=default.wire_format)
    add("--scored-text", choices=settings.SCORED_TEXTS, default=default.scored_text)
    scorer = parser.add_mutually_exclusive_group()
    scorer.add_argument(
        "--lexicon", help="Parquet word list to use in place of the starter list"
    )
    scorer.add_argument("--model", help="score with the model that `train` stored here")
