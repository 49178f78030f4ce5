"""Run a corpus operator on a Parquet table and write the full result to a new directory."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curvecast.llm.alignment import align_tokens, count_links
from curvecast.llm.chats import format_chats
from curvecast.llm.classifier import fit_quality_model
from curvecast.llm.decontamination import MatchSettings, drop_contaminated
from curvecast.llm.frames import use_small_batches, text_or_empty
from curvecast.llm.jaccard import JaccardSettings, drop_near_duplicates
from curvecast.llm.mixing import MixSettings, build_mixture
from curvecast.llm.packing import SEQUENCE_TOKENS, build_packed_sequences
from curvecast.llm.phrases import PhraseSettings, find_collocations
from curvecast.llm.quality_rules import apply_quality_rules
from curvecast.llm.queries import MIN_QUALITY_SCORE
from curvecast.llm.sharding import write_shards
from curvecast.llm.substrings import RepeatSettings, remove_repeats
from curvecast.llm.surrogates import replace_personal_data
from curvecast.llm.token_files import write_tokens
from curvecast.session import build_session

Command = Callable[[DataFrame, Namespace], DataFrame | None]

_COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}


def _register_command(name: str, **options: dict) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("judge")
def _apply_quality_rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute per-document statistics and the weighted result of the quality rules."""
    return apply_quality_rules(docs)


@_register_command(
    "keep-good",
    labels={"required": True},
    least_score={"type": float, "default": MIN_QUALITY_SCORE},
)
def _filter_by_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality classifier on a label table and keep documents that reach the minimum score."""
    model = fit_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    return docs.filter(
        model.score(docs.sparkSession, text_or_empty()) >= args.least_score
    )


@_register_command(
    "deduplicate",
    threshold={"type": float, "default": JaccardSettings.threshold},
    shingle_words={"type": int, "default": JaccardSettings.shingle_words},
    miss_rate={"type": float, "default": JaccardSettings.miss_rate},
)
def _deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(
        docs,
        JaccardSettings(args.shingle_words, args.threshold, miss_rate=args.miss_rate),
    )


@_register_command(
    "remove-repeats", min_words={"type": int, "default": RepeatSettings.min_words}
)
def _remove_repeated_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove repeated passages from the documents."""
    return remove_repeats(
        docs, RepeatSettings(args.min_words, anchor_words=max(1, args.min_words // 4))
    )


@_register_command(
    "decontaminate",
    benchmark={"required": True},
    edit_rate={"type": float, "default": MatchSettings.edit_rate},
)
def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain an item from a benchmark table."""
    return drop_contaminated(
        docs,
        docs.sparkSession.read.parquet(args.benchmark),
        MatchSettings(args.edit_rate),
    )


@_register_command(
    "replace-personal-data", key_file={"required": True, "type": Path}, known_names={}
)
def _replace_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace PII with surrogate values generated using a secret key from a local file."""
    known_names = (
        docs.sparkSession.read.parquet(args.known_names) if args.known_names else None
    )
    return replace_personal_data(
        docs, args.key_file.read_text(encoding="utf-8").strip(), known_names
    )


@_register_command(
    "mix",
    target_entropy={"type": float},
    max_epochs={"type": float, "default": MixSettings.max_epochs},
    total_tokens={"type": int},
    seed={"type": int, "default": MixSettings.seed},
)
def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Build a document read order that weights the sources more evenly."""
    return build_mixture(
        docs,
        MixSettings(
            args.target_entropy, args.max_epochs, args.total_tokens, seed=args.seed
        ),
    )


@_register_command("shard", shards={"required": True, "type": int})
def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write documents to shards of similar byte size, keeping identical texts in the same shard."""
    write_shards(docs, args.out, args.shards)


@_register_command(
    "encode", tokenizer_file={"required": True}, end_id={"required": True, "type": int}
)
def _encode(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the documents and write token files."""
    write_tokens(docs, args.out, args.tokenizer_file, args.end_id)


@_register_command(
    "pack",
    tokenizer_file={"required": True},
    end_id={"required": True, "type": int},
    capacity={"type": int, "default": SEQUENCE_TOKENS},
)
def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents' token ids into training sequences, aiming for the fewest sequences."""
    return build_packed_sequences(docs, args.tokenizer_file, args.end_id, args.capacity)


@_register_command("align", a_file={"required": True}, b_file={"required": True})
def _align(docs: DataFrame, args: Namespace) -> DataFrame:
    """Align each document's token ids from two tokenizers into groups that cover the same bytes."""
    return align_tokens(docs, args.a_file, args.b_file)


@_register_command(
    "link-vocabularies", a_file={"required": True}, b_file={"required": True}
)
def _link_vocabularies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count how often each pair of token ids from two tokenizers ends at the same offset."""
    return count_links(align_tokens(docs, args.a_file, args.b_file))


@_register_command(
    "mine-phrases",
    most_words={"type": int, "default": PhraseSettings.most_words},
    least_count={"type": int, "default": PhraseSettings.least_count},
    top={"type": int, "default": PhraseSettings.top},
)
def _mine_phrases(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find the strongest collocations in each language."""
    return find_collocations(
        docs, PhraseSettings(args.most_words, args.least_count, top=args.top)
    )


@_register_command("format-chats")
def _format_chats(conversations: DataFrame, args: Namespace) -> DataFrame:
    """Format logged conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_chats(conversations)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m curvecast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("table", help="the Parquet file or folder to read")
        subparser.add_argument("out", help="the folder to write, which must be new")
        for option, kwargs in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    use_small_batches(spark)
    if (result := args.run(spark.read.parquet(args.table), args)) is not None:
        result.write.parquet(args.out)
