"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.llm.alignment import align_tokens, groups_digest, compute_link_support
from curvecast.llm.chats import format_chats
from curvecast.llm.classifier import fit_quality_model
from curvecast.llm.decontamination import flag_contamination
from curvecast.llm.frames import use_small_batches, text_or_empty
from curvecast.llm.jaccard import cluster_near_duplicates
from curvecast.llm.mixing import build_mixture
from curvecast.llm.packing import pack_pieces, tokenize_into_pieces
from curvecast.llm.phrases import find_collocations
from curvecast.llm.quality_rules import apply_quality_rules
from curvecast.llm.sharding import assign_shards
from curvecast.llm.substrings import remove_repeats
from curvecast.llm.surrogates import replace_personal_data
from curvecast.llm.token_files import read_tokens, write_tokens
from curvecast.session import checkpoint, new_scratch_path

NUM_SHARDS = 40
MIN_QUALITY_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
EOS_TOKEN_ID = 1
SECRET_CONFIG_KEY = "spark.curvecast.surrogates.secret"
DEMO_SECRET = "public key for trial runs"

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table from ``data_dir``."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Fit a quality model to the documents and training labels in ``data_dir`` and return its score for ``text``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    ).score(spark, text_or_empty())


def token_digests(
    docs: DataFrame, folder: str | None = None, keep_order: bool = False
) -> DataFrame:
    """Write ``docs`` as token files, read them back, and return each document's offset, token count and checksum.

    ``folder`` defaults to a new shared scratch directory.
    """
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_file(), EOS_TOKEN_ID, keep_order=keep_order)
    log.info("wrote token files to %s", folder)
    return read_tokens(docs.sparkSession, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered training mixture the size of the corpus, with source weights 75% of the way to uniform."""
    return build_mixture(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and the weighted result of the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "posterior", "objections"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word substrings and return each document's removed word count and a hash of its remaining text."""
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates. For real data, set ``SECRET_CONFIG_KEY`` in the session."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can test guesses at the surrogates",
            SECRET_CONFIG_KEY,
        )
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), secret
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the whole corpus through token files and return each document's offset, length and checksum."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"))


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversation turns as ChatML, dropping conversations that are a prefix of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, keeping identical texts in the same shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(
        docs, NUM_SHARDS, carried={"text_crc32": F.crc32(text_or_empty())}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a model trained without the held-out labels."""
    score = quality_score(spark, data_dir).alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, within an edit distance of 15% of the item's word count."""
    return flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's placement and checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file(), EOS_TOKEN_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's byte-level to SentencePiece token alignment and its links' corpus-wide support."""
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        *map(tokenizer_file, ALIGNED_TOKENIZERS),
    )
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_cuts"}
    summary = {
        name: F.size(array_col).cast("bigint") for name, array_col in size_cols.items()
    } | {"groups_sha256": groups_digest()}
    checkpointed = checkpoint(
        aligned.withColumns(summary).drop("a_ids", "b_ids", "a_cuts", "b_cuts")
    )
    with_support = (
        checkpointed.select("doc_id", *summary)
        .join(compute_link_support(checkpointed), "doc_id", "left")
        .fillna(0)
    )
    return with_support.select(
        "doc_id", *size_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return find_collocations(read_corpus_table(spark, data_dir, "documents"))
