"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayside.frames import local_frame
from quayside.llm.chat import format_conversations, turns_to_events
from quayside.llm.exact_dedup import drop_copies
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.language_model import score_texts, train_language_model
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.mixing import mix_sources, explode_copies
from quayside.llm.packing import pack_sequences
from quayside.llm.quality import drop_low_quality
from quayside.llm.sharding import assign_shards, write_shards
from quayside.llm.toxicity import drop_toxic, train_toxicity
from quayside.scratch import scratch_scope
from quayside.session import build_session


def source_and_number(argument: str) -> tuple[str, float]:
    source, number = argument.rsplit("=", 1)
    return source, float(number)


_BY_SOURCE = dict(type=source_and_number, nargs="+", metavar="SOURCE=NUMBER")
_OPTIONS = {
    "--input": dict(required=True, help="the Parquet table to read"),
    "--output": dict(required=True, help="the new folder to write"),
    "--plain-turns": dict(
        action="store_true", help="the rows are finished turns, and not events"
    ),
    "--min-documents": dict(
        type=int,
        default=3,
        help="a line goes if this many have it (default: %(default)s)",
    ),
    "--min-length": dict(
        type=int, default=20, help="shorter lines always stay (default: %(default)s)"
    ),
    "--width": dict(
        type=int, default=5, help="the words in a shingle (default: %(default)s)"
    ),
    "--threshold": dict(
        type=float,
        default=0.8,
        help="the least Jaccard similarity (default: %(default)s)",
    ),
    "--labels": dict(
        required=True, help="a Parquet table of doc_id and toxic, for some of the input"
    ),
    "--terms": dict(
        nargs="+",
        default=(),
        metavar="TERM",
        help="terms to look for beside the learned ones",
    ),
    "--confidence": dict(
        type=float,
        default=0.9999,
        help="the share of usual texts to keep (default: %(default)s)",
    ),
    "--training": dict(required=True, help="the Parquet corpus to learn from"),
    "--weights": dict(
        required=True, help="sources that are not named are left out", **_BY_SOURCE
    ),
    "--budget": dict(
        type=float,
        default=1.0,
        help="the words to take, over those of the input (default: %(default)s)",
    ),
    "--max-copies": dict(
        type=int,
        default=2,
        help="the most times that a document is taken (default: %(default)s)",
    ),
    "--seed": dict(
        type=int,
        default=0,
        help="the same seed gives the same mix (default: %(default)s)",
    ),
    "--shards": dict(type=int, required=True, help="the number of shards"),
    "--tokenizer": dict(
        required=True, help="a file of the tokenizers library, on this machine"
    ),
    "--end-id": dict(
        type=int, required=True, help="the id that follows every document"
    ),
    "--window": dict(
        type=int, default=2048, help="the tokens in a window (default: %(default)s)"
    ),
    "--proportions": dict(
        default=(),
        help="shares of each window (default: as in the input)",
        **_BY_SOURCE,
    ),
}

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, ("--input", "--output", *options)
        return command

    return register


@_register_command("format-chats", "--plain-turns")
def _format_chats(log: DataFrame, options: Namespace) -> DataFrame:
    """Merge chat events into final messages and render them with their loss spans."""
    return format_conversations(turns_to_events(log) if options.plain_turns else log)


@_register_command("drop-copies")
def _drop_exact_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_copies(docs)


@_register_command("drop-repeated-lines", "--min-documents", "--min-length")
def _drop_repeated_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in only one document."""
    return drop_repeated_lines(docs, options.min_documents, options.min_length)


@_register_command("drop-near-duplicates", "--width", "--threshold")
def _drop_near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document per group of near-duplicates, based on word shingle similarity."""
    return drop_near_duplicates(docs, options.width, options.threshold)


@_register_command("drop-toxic", "--labels", "--terms")
def _drop_toxic(docs: DataFrame, options: Namespace) -> DataFrame:
    """Learn toxic terms from labelled documents and drop documents that use them abusively."""
    return drop_toxic(
        docs,
        train_toxicity(
            docs, docs.sparkSession.read.parquet(options.labels), options.terms
        ),
    )


@_register_command("drop-low-quality", "--confidence")
def _drop_low_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs, confidence=options.confidence)


@_register_command("score", "--training")
def _score(docs: DataFrame, options: Namespace) -> DataFrame:
    """Score each text in bits per byte with a language model fitted to the training corpus."""
    return score_texts(
        docs, train_language_model(docs.sparkSession.read.parquet(options.training))
    )


@_register_command("mix", "--weights", "--budget", "--max-copies", "--seed")
def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Resample documents so that each source's share of words matches its weight."""
    weights = local_frame(
        docs.sparkSession,
        [*dict(options.weights).items()],
        {"source": "string", "weight": "double"},
    )
    return explode_copies(
        mix_sources(
            docs, weights, options.budget, options.max_copies, seed=options.seed
        )
    )


@_register_command("shard", "--shards")
def _shard(docs: DataFrame, options: Namespace) -> None:
    """Shuffle documents into shards of roughly equal byte size, one folder per shard."""
    write_shards(assign_shards(docs, options.shards), options.output)


@_register_command("pack", "--tokenizer", "--end-id", "--window", "--proportions")
def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize documents and pack them into windows that each match the source proportions."""
    return pack_sequences(
        docs,
        options.tokenizer,
        options.end_id,
        options.window,
        dict(options.proportions),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result = _COMMANDS[options.command][0](
            spark.read.parquet(options.input), options
        )
        if result is not None:
            result.write.parquet(options.output)
