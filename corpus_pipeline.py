"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. See each underlying operator's
docstring for how it handles nulls, empty texts and duplicate rows. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.inputs import TOXICITY_HOLDOUT, read_table, load_training_labels
from paysieve.llm.near_duplicates import drop_near_duplicates
from paysieve.llm.packing import pack_documents
from paysieve.llm.secret_scan import PLACEHOLDER, fit_strength_estimator, redact_secrets
from paysieve.llm.token_files import write_token_files
from paysieve.llm.tokenizing import Encoder, get_tokenizer_path
from paysieve.llm.toxicity import drop_toxic, fit_toxicity
from paysieve.sources.scratch import materialize, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    labels = load_training_labels(spark, sf_dir, "toxic", TOXICITY_HOLDOUT)
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that quotes a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update ``n_chars``. No documents are dropped."""
    redacted = redact_secrets(docs, fit_strength_estimator(docs))
    n_chars = F.when(F.col("text").contains(PLACEHOLDER), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences and return one row per document segment."""
    return pack_documents(docs, Encoder(get_tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Returns the placement of each document segment. If ``token_folder`` is given, it must be a new directory,
    and the tokens that the segments refer to are written there.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        if token_folder:
            write_token_files(docs, token_folder, Encoder(get_tokenizer_path()))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
