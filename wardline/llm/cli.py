"""The command line of the corpus operators: ``python -m wardline.llm COMMAND INPUT OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from wardline.llm.chat import format_conversations
from wardline.llm.clustering import KMeans, assign_to_clusters, cluster_embeddings
from wardline.llm.embedding_dedup import drop_near_duplicate_embeddings
from wardline.llm.exact_dedup import drop_exact_duplicates
from wardline.llm.language import fit_language_model
from wardline.llm.linking import Similarity
from wardline.llm.mixing import Recipe, mix_sources
from wardline.llm.near_dedup import drop_near_duplicates
from wardline.llm.paragraph_dedup import remove_repeated_paragraphs
from wardline.llm.quality import apply_quality_rules
from wardline.llm.repair import repair_conversations, explode_repaired_turns
from wardline.llm.repair_grammar import EditCosts
from wardline.llm.suffix_dedup import remove_repeated_strings
from wardline.llm.token_store import write_token_store
from wardline.llm.unigram import UnigramModel
from wardline.session import build_session


def identify_language(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add every document's language, as learnt from those that have a lang."""
    return fit_language_model(docs, args.max_documents).identify(docs)


def exact_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, Similarity(args.percent))


def quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove each host's boilerplate lines, and judge every document."""
    return apply_quality_rules(docs, args.host)


def paragraph_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the paragraphs and passages that nearly repeat earlier ones."""
    return remove_repeated_paragraphs(docs, Similarity(args.percent), args.min_words)


def suffix_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the byte strings that an earlier document holds."""
    return remove_repeated_strings(docs, args.min_bytes)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop and repeat documents until the sources have their weights."""
    return mix_sources(
        docs, Recipe(args.weights, args.budget_share, args.max_epochs, args.seed)
    )


def sentencepiece(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add every text's SentencePiece ids."""
    return UnigramModel.load(args.model).encode(docs)


def token_store(docs: DataFrame, args: Namespace) -> None:
    """Write every text's ids as binary shards, with an index by document."""
    write_token_store(docs, args.output, args.tokenizer, args.end_id)


def format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Turn the rows of conversations into training text with a loss mask."""
    return format_conversations(turns, args.segment_turns)


def repair_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Give every conversation alternating turns by the cheapest edits, and count its faults."""
    repaired = repair_conversations(
        turns, EditCosts(args.rerole, args.delete, args.insert, args.truncated)
    )
    return explode_repaired_turns(repaired) if args.as_turns else repaired


def embedding_dedup(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Keep one vector of each group of nearly parallel ones."""
    return drop_near_duplicate_embeddings(embeddings, args.least_cosine)


def cluster(embeddings: DataFrame, args: Namespace) -> None:
    """Write every vector's cluster as the table assigned, and the centroids as clusters."""
    found = cluster_embeddings(
        embeddings, KMeans(**{name: getattr(args, name) for name in asdict(KMeans())})
    )
    found.assigned.write.parquet(f"{args.output}/assigned")
    found.clusters.write.parquet(f"{args.output}/clusters")


def assign_clusters(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Give further vectors the nearest of the centroids that the command cluster wrote."""
    clusters = embeddings.sparkSession.read.parquet(f"{args.clustered}/clusters")
    return assign_to_clusters(
        embeddings, clusters, KMeans(dimensions=args.dimensions, scale=args.scale)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardline.llm")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[DataFrame, Namespace], DataFrame | None], **defaults: object
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("input", help="Parquet table to read")
        command.add_argument("output", help="new folder for the result")
        for name, value in defaults.items():
            flag = f"--{name.replace('_', '-')}"
            command.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return command

    add(identify_language, max_documents=4_000)
    add(exact_dedup)
    add(near_dedup, percent=Similarity.percent)
    add(quality, host="source")
    add(paragraph_dedup, percent=Similarity.percent, min_words=25)
    add(suffix_dedup, min_bytes=50)
    command = add(
        mix,
        budget_share=Recipe.budget_share,
        max_epochs=Recipe.max_epochs,
        seed=Recipe.seed,
    )
    command.add_argument(
        "--weights",
        type=float,
        nargs="+",
        default=Recipe.weights,
        help="for the sorted sources",
    )
    add(sentencepiece).add_argument(
        "--model", required=True, help="a SentencePiece model file"
    )
    command = add(token_store)
    command.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    add(format_chats, segment_turns=256)
    command = add(repair_chats, **asdict(EditCosts()))
    command.add_argument(
        "--as-turns",
        action="store_true",
        help="write a row per turn, as format-chats reads them",
    )
    add(embedding_dedup, least_cosine=0.9)
    add(cluster, **asdict(KMeans()))
    command = add(assign_clusters, dimensions=KMeans.dimensions, scale=KMeans.scale)
    command.add_argument(
        "--clustered",
        required=True,
        help="the output of cluster, made with the same scale",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(build_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
