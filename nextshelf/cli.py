"""The command line: one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.ratings import RELEVANCE_THRESHOLD
from nextshelf.operators import tuning
from nextshelf.operators.als import AlsSettings
from nextshelf.operators.recommend import EVALUATED_BOOKS, SHOWN_BOOKS
from nextshelf.operators.search.index import build_index
from nextshelf.operators.splits import SplitRule
from nextshelf.plans import (
    evaluation,
    handover,
    new_books,
    preparation,
    refitting,
    retrieval,
    serving,
    training,
)
from nextshelf.queries.listing import all_queries
from nextshelf.sources.models import (
    load_model,
    load_vectors,
    read_mllib_model,
    save_model,
)
from nextshelf.sources.tables import (
    resolve_table_path,
    publish_table,
    read_interactions,
)
from nextshelf.sources.versions import VersionedOutput
from nextshelf.streaming import landing, learning, monitors
from nextshelf.streaming.feed import read_feed

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 100

PATH_HELP = {
    "log": "the reading log",
    "feed": "the table or folder of delivered changes",
    "train": "the ratings to fit",
    "val": "the ratings that settings and models are compared on",
    "test": "the ratings to predict",
    "held_out": "the ratings to score against",
    "users": "a table whose user_id column names the readers to serve",
    "user_map": "a table of user_id and user_handle",
    "model": "the model's folder",
    "index": "the folder of the model's search index",
    "source": "the folder that MLlib saved",
    "output": "the job's output folder",
}

# Each stream, with the options that it needs and how to read them.
_LOG = {"log": read_interactions}
_MODEL = {"model": load_model}
_BOOK_VECTOR_LOADERS = {"model": partial(load_vectors, side="book")}
STREAMS = {
    "ingest": (landing.IngestFeed, {}),
    "route-splits": (landing.RouteSplits, _LOG),
    "active-users": (monitors.NewlyActiveUsers, _LOG),
    "book-ratings": (monitors.BookRatings, {}),
    "daily-error": (monitors.DailyError, _MODEL),
    "trending": (monitors.TrendingBooks, {}),
    "recommendations": (learning.RefreshRecommendations, _LOG | _BOOK_VECTOR_LOADERS),
    "model": (learning.RefreshModel, _LOG | _MODEL),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report. Refused input gives the exit status 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nextshelf").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"nextshelf {args.command}").getOrCreate()
    try:
        outcome = args.job(spark, args)
    except (ValueError, FileNotFoundError) as refusal:
        print(f"nextshelf {args.command}: {refusal}", file=sys.stderr)
        return 2
    if outcome is not None:
        outcome.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write usable log rows apart from unusable ones."""
    return preparation.validate_log(spark, args.log, args.output)


def prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Sample active readers and write train, validation and test tables."""
    return preparation.prepare(
        spark, args.log, args.output, _settings_from_args(SplitRule, args)
    )["funnel"]


def release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Put train, validation and test tables at fixed paths that any Parquet reader opens."""
    return handover.release_splits(
        spark, args.log, args.val, args.test, args.output, args.feed
    )


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a feed into the table of each reader and book's current row."""
    return (
        preparation.merge_feed(spark, args.log, args.feed, args.output)
        .groupBy("action")
        .count()
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit a factor model and save it."""
    model = training.train(
        spark, args.train, args.model, _settings_from_args(AlsSettings, args)
    )
    print(
        f"saved {model.most_users} readers and {model.most_books} books to {args.model}"
    )


def tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report error and ranking quality for a grid of ranks and penalties."""
    return training.tune(spark, args.train, args.val, _grid_from_args(args), args.k)


def select(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refit the best grid setting with the validation rows, and predict the test rows."""
    paths = args.train, args.val, args.test, args.output
    predictions = training.select_and_refit(spark, *paths, _grid_from_args(args))
    return publish_table(predictions, f"{args.output}/predictions")


def refit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain from a saved model's book vectors; a rerun goes on where it stopped."""
    paths = args.train, args.val, args.model, args.output
    return refitting.warm_start_refit(spark, *paths, args.iterations, args.reg)


def promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain, and publish the new model if it beats the saved one."""
    paths = args.train, args.val, args.model, args.output
    return training.promote(spark, *paths, _settings_from_args(AlsSettings, args))


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report a saved model's RMSE, MAP, NDCG and precision."""
    return evaluation.evaluate(spark, args.held_out, args.model, args.k, args.threshold)


def experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Prepare, train and evaluate; a rerun keeps the finished stages."""
    rule = _settings_from_args(SplitRule, args)
    settings = _settings_from_args(AlsSettings, args)
    return evaluation.run_experiment(
        spark, args.log, args.output, rule, settings, args.k
    )


def retrieve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Time and score exact or approximate retrieval."""
    return retrieval.retrieve(
        spark, args.held_out, args.model, args.method, args.k, args.probes
    )


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Weigh exact retrieval against several levels of approximate effort."""
    return retrieval.compare_retrieval(spark, args.held_out, args.model, args.k)


def index(spark: SparkSession, args: Arguments) -> None:
    """Save a search index of a model's books."""
    built = build_index(
        load_vectors(spark, args.model, "book"), args.output, args.cells
    )
    print(f"saved {built.n_items} books in {built.n_cells} cells to {args.output}")


def add_books(spark: SparkSession, args: Arguments) -> None:
    """Save a model with a feed's new books added, and add them to its search index."""
    grown = new_books.add_new_books(
        spark, args.feed, args.model, args.index, args.output
    )
    print(f"the model at {args.output} and its index hold {grown.n_items} books")


def recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the best books of all or some readers."""
    return serving.write_recommendations(
        spark, args.model, args.output, args.k, args.users, args.unread_in, args.index
    )


def rerank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Learn to weigh a model's scores against popularity, and write readers' best unread books."""
    paths = args.model, args.log, args.val, args.users, args.output
    return serving.write_reranked(spark, *paths, args.k)


def recommend_by_handle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a model over text handles and write the best books of the given readers."""
    paths = args.train, args.users, args.user_map, args.output
    return serving.recommend_by_handle(
        spark, *paths, args.k, _settings_from_args(AlsSettings, args)
    )


def import_mllib(spark: SparkSession, args: Arguments) -> None:
    """Convert a saved MLlib model of two string indexers and ALS."""
    save_model(read_mllib_model(spark, args.source, args.id_type), args.model)


def path(spark: SparkSession, args: Arguments) -> None:
    """Print the plain path at which any Parquet reader finds an output's current content."""
    print(resolve_table_path(spark, args.output))


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the subfolders of an output that its current version no longer needs."""
    for path in VersionedOutput(spark, args.output).superseded():
        print(path)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write a model's vectors under their raw ids."""
    serving.export_factors(spark, args.model, args.output)


def extend(spark: SparkSession, args: Arguments) -> None:
    """Write a model's dictionaries with a feed's new ids added."""
    serving.extend_dictionaries(spark, args.feed, args.model, args.output)


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Follow a folder of feed files; a restart resumes from the output folder."""
    kind, readers = STREAMS[args.name]
    if missing := [
        f"--{option}" for option in readers if getattr(args, option) is None
    ]:
        raise ValueError(f"the stream {args.name} needs {' and '.join(missing)}")
    inputs = (read(spark, getattr(args, option)) for option, read in readers.items())
    job = kind(spark, args.output, *inputs)
    feed = read_feed(spark, args.feed, args.files_per_batch)
    return job.catch_up(feed, args.every, args.forget_after)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    rows = all_queries()[args.name](spark, args.data)
    return publish_table(rows, args.output) if args.output else rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nextshelf", description="Book recommendations on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable, *paths: str, k: int | None = None
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(job=job)
        for argument in paths:
            added.add_argument(argument, help=PATH_HELP[argument])
        if k:
            added.add_argument(
                "--k", type=_count, default=k, help=f"list length (default {k})"
            )
        return added

    command(validate, "log", "output")
    _add_settings_options(command(prepare, "log", "output"), SplitRule())
    command(merge, "log", "feed", "output")
    _add_settings_options(command(train, "train", "model"), AlsSettings())
    _add_grid_options(command(tune, "train", "val", k=EVALUATED_BOOKS))
    _add_grid_options(command(select, "train", "val", "test", "output"))
    _add_settings_options(
        command(promote, "train", "val", "model", "output"), AlsSettings()
    )
    whole = command(experiment, "log", "output", k=EVALUATED_BOOKS)
    _add_settings_options(whole, SplitRule(fraction=1.0), AlsSettings())
    command(compare, "held_out", "model", k=EVALUATED_BOOKS)
    command(export, "model", "output")
    command(extend, "feed", "model", "output")
    command(add_books, "feed", "model", "index", "output")
    command(rerank, "model", "log", "val", "users", "output", k=SHOWN_BOOKS)
    command(path, "output")
    command(superseded, "output")

    sub = command(
        recommend_by_handle, "train", "users", "user_map", "output", k=SHOWN_BOOKS
    )
    _add_settings_options(sub, AlsSettings())

    sub = command(release, "log", "val", "test", "output")
    sub.add_argument(
        "--feed", help="also train on these changes, and hold out no pair that trains"
    )

    sub = command(import_mllib, "source", "model")
    sub.add_argument("--id-type", choices=("bigint", "string"), default="bigint")

    sub = command(refit, "train", "val", "model", "output")
    sub.add_argument("--iterations", type=_count, default=AlsSettings.iterations)
    sub.add_argument("--reg", type=float, default=AlsSettings.reg)

    sub = command(evaluate, "held_out", "model", k=EVALUATED_BOOKS)
    sub.add_argument(
        "--threshold",
        type=float,
        default=RELEVANCE_THRESHOLD,
        help="lowest good rating",
    )

    sub = command(retrieve, "held_out", "model")
    sub.add_argument("method", choices=retrieval.METHODS)
    sub.add_argument("k", type=_count)
    sub.add_argument(
        "--probes", type=_count, help="cells per reader (default: as each needs)"
    )

    sub = command(index, "model", "output")
    sub.add_argument(
        "--cells", type=_count, help="default: the square root of the book count"
    )

    sub = command(recommend, "model", "output", k=SHOWN_BOOKS)
    sub.add_argument("--users", help="serve only the readers of this table")
    sub.add_argument(
        "--unread-in", help="leave out the books that this log marks as read"
    )
    sub.add_argument("--index", help="answer approximately from this saved index")

    sub = command(stream)
    sub.add_argument("name", choices=STREAMS)
    for argument in ("feed", "output", "--log", "--model"):
        sub.add_argument(argument, help=PATH_HELP[argument.lstrip("-")])
    sub.add_argument("--every", help="keep running at an interval such as '1 minute'")
    sub.add_argument(
        "--forget-after", help="drop state and events older than, say, '30 days'"
    )
    sub.add_argument("--files-per-batch", type=_count)

    sub = command(query)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in all_queries().items()
    )
    sub.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    sub.add_argument("data")
    sub.add_argument("--output", help="also publish all rows to this folder")
    return parser


def _add_settings_options(
    parser: argparse.ArgumentParser, *defaults: SplitRule | AlsSettings
) -> None:
    """One option per field of the given settings."""
    for name, value in {
        f.name: getattr(d, f.name) for d in defaults for f in fields(d)
    }.items():
        if isinstance(value, bool):
            kind = {"action": "store_true"}
        elif isinstance(value, tuple):
            kind = {"type": float, "nargs": len(value)}
        else:
            kind = {"type": _count if value is None else type(value)}
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(option, default=value, help="default: %(default)s", **kind)


def _add_grid_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--ranks", type=_count, nargs="+", default=tuning.RANKS)
    parser.add_argument("--regs", type=float, nargs="+", default=tuning.REGS)


def _grid_from_args(args: Arguments) -> tuple[AlsSettings, ...]:
    return tuning.settings_grid(args.ranks, args.regs)


def _settings_from_args(settings: type, args: Arguments):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)
