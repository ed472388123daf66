"""The command line: ``python -m tablewright.llm <command> SOURCE TARGET``.

Each command reads one Parquet table and writes a new one, so the target of one can be the source of the next.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.fingerprints import add_fingerprints
from tablewright.llm.frames import use_small_batches
from tablewright.llm.html_extraction import extract_main_text, fit_weights
from tablewright.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tablewright.llm.language_id import fit_language_identifier
from tablewright.llm.line_dedup import LineIndex, dedup_lines
from tablewright.llm.packing import (
    SEQUENCE_LENGTH,
    assemble_sequences,
    split_documents,
    pack,
)
from tablewright.llm.pii import find_personal_data, mask_personal_data
from tablewright.llm.suffix_dedup import remove_duplicate_substrings
from tablewright.llm.tokens import tokenize
from tablewright.llm.top_k import top_k_search
from tablewright.reporting import LOGGER
from tablewright.session import build_session
from tablewright.sources.folders import exists


def _extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each page's html by its main text."""
    return extract_main_text(pages, fit_weights(pages, content=args.content)).drop(
        "html"
    )


def _languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's language, and whether it fits none."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    return fit_language_identifier(labelled).transform(docs)


def _lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove the lines that many documents hold."""
    return dedup_lines(
        docs,
        args.min_chars,
        args.min_docs,
        index=LineIndex(docs.sparkSession, args.index),
    )


def _duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return (jaccard_join if args.report else drop_near_duplicates)(
        docs, args.words, args.threshold
    )


def _passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the long passages of each text that occur twice in the corpus, and the bytes that are left."""
    return remove_duplicate_substrings(docs, args.window)


def _mask(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data and secrets by the name of their kind."""
    return (find_personal_data if args.report else mask_personal_data)(docs)


def _fingerprint(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's fuzzy fingerprint."""
    return add_fingerprints(docs)


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    pieces = split_documents(tokenize(docs, args.tokenizer), args.capacity, args.end_id)
    return assemble_sequences(pack(pieces, args.capacity))


def _search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find each query's embeddings of largest inner product."""
    return top_k_search(
        vectors.sparkSession.read.parquet(args.queries),
        vectors,
        args.k,
        exclude_own=args.exclude_own,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, columns: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.add_argument("source", help=f"a Parquet table with {columns}")
        added.add_argument("target", help="a new folder for the result")
        added.set_defaults(action=action)
        return added

    command(_extract, "html").add_argument(
        "--content", metavar="COLUMN", help="the true main text of some pages"
    )

    identifying = command(_languages, "text")
    identifying.add_argument(
        "--labelled",
        metavar="TABLE",
        help="text and lang to learn from; by default the source",
    )

    cleaning = command(_lines, "doc_id and text")
    cleaning.add_argument(
        "--min-chars", type=int, default=20, help="shorter lines always stay"
    )
    cleaning.add_argument(
        "--min-docs", type=int, default=3, help="how many documents make a line common"
    )
    cleaning.add_argument(
        "--index",
        metavar="FOLDER",
        help="remember the lines there, for later deliveries",
    )

    joining = command(_duplicates, "doc_id and text")
    joining.add_argument("--words", type=int, default=5, help="the words in a shingle")
    joining.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="the Jaccard similarity that links two texts",
    )
    joining.add_argument(
        "--report", action="store_true", help="write every document's group instead"
    )

    command(_passages, "doc_id and text").add_argument(
        "--window", type=int, default=400, help="the least bytes"
    )

    command(_mask, "text").add_argument(
        "--report", action="store_true", help="add the spans instead"
    )

    command(_fingerprint, "text")

    packing = command(_pack, "doc_id and text")
    packing.add_argument(
        "--tokenizer",
        required=True,
        metavar="FILE",
        help="the JSON file of a byte-level BPE",
    )
    packing.add_argument(
        "--capacity", type=int, default=SEQUENCE_LENGTH, help="the tokens in a sequence"
    )
    packing.add_argument(
        "--end-id", type=int, default=0, help="the token that ends a document"
    )

    searching = command(_search, "vec_id and embedding")
    searching.add_argument(
        "--queries", required=True, metavar="TABLE", help="with the same columns"
    )
    searching.add_argument("-k", type=int, default=10)
    searching.add_argument(
        "--exclude-own",
        action="store_true",
        help="skip the row that has the query's id",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    LOGGER.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    use_small_batches(spark)
    try:
        if exists(spark, args.target):
            raise FileExistsError(f"{args.target} already exists")
        args.action(spark.read.parquet(args.source), args).write.parquet(args.target)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
