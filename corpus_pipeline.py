"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return rows of
``docs`` with the schema unchanged. Every stage treats null text as empty, processes long text without truncation,
accepts extra columns with any name, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from curvecast.llm.decontamination import drop_contaminated
from curvecast.llm.jaccard import drop_near_duplicates
from curvecast.llm.mixing import mix_sources
from curvecast.llm.queries import (
    MIN_QUALITY_SCORE,
    read_corpus_table,
    quality_score,
    token_digests,
    tokenizer_file,
)
from curvecast.llm.token_files import token_count
from curvecast.session import new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labels in ``sf_dir``. Scores use only the row's text."""
    return docs.filter(quality_score(spark, sf_dir) >= MIN_QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Drop null ids and keep texts with no words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, rows that share an id with them, and rows with a null id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows according to the source mixture, in training order. Each id appears zero or more times.

    Source sizes are measured in the tokens that the next stage writes. A null source is treated as its own source,
    and rows with a null id are dropped.
    """
    return mix_sources(docs, tokens=token_count(spark, tokenizer_file()))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates and null ids, to token files and return digests of the data read back.

    The files preserve the stored row order, so a sequential read follows the mixture order.
    """
    return token_digests(docs, token_folder, keep_order=True)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory. Token files also go to the scratch
    directory unless ``token_folder`` is set.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        options = {"token_folder": token_folder} if stage is encode else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
