"""Named queries that apply each corpus operator to the full ``documents`` table and return per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import quality_classifier, toxicity
from paysieve.llm.decontamination import find_benchmark_matches
from paysieve.llm.inputs import (
    LANGUAGE_HOLDOUT,
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    Holdout,
    read_table,
    load_training_labels,
)
from paysieve.llm.languages import fit_language_model, with_languages
from paysieve.llm.near_duplicates import group_near_duplicates
from paysieve.llm.packing import pack_documents
from paysieve.llm.quality_rules import apply_quality_rules
from paysieve.llm.repeats import remove_duplicate_substrings
from paysieve.llm.secret_scan import (
    FIXED_PATTERNS,
    fit_strength_estimator,
    with_secrets,
)
from paysieve.llm.token_files import read_token_files, write_token_files
from paysieve.llm.tokenizing import Encoder, get_tokenizer_path
from paysieve.runtime import new_scratch_dir


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates at 75% Jaccard similarity of five-word shingles and flag the documents to keep."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the 25% holdout's labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, load_training_labels(spark, sf_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return _select_predictions(
        toxicity.with_toxicity(docs, model), TOXICITY_HOLDOUT, toxicity.THRESHOLD
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences; no sequence repeats a source or text."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), Encoder(get_tokenizer_path())
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location, length and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        Encoder(get_tokenizer_path(), end_id=0),
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans, holding out a third of the corpus from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = LANGUAGE_HOLDOUT.contains()
    predictions = with_languages(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and hash the ids of the matched items."""
    matches = find_benchmark_matches(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return matches.withColumn(
        "items", F.sort_array(F.array_distinct("matches.item_id"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(transform(matches, match -> match.end - match.start)), 0) AS longest_match",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""
    docs = read_table(spark, sf_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secrets(docs, fit_strength_estimator(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*FIXED_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's smoothed failure rate, and whether it passes the rules."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's substrings of 50+ bytes that occur in an earlier document, and hash the remainder."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a model trained without the 20% holdout's labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality_classifier.fit_quality(
        docs, load_training_labels(spark, sf_dir, "quality", QUALITY_HOLDOUT)
    )
    return _select_predictions(
        quality_classifier.with_quality(docs, model),
        QUALITY_HOLDOUT,
        quality_classifier.THRESHOLD,
    )


def _select_predictions(
    scored_docs: DataFrame, holdout: Holdout, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", holdout.contains().alias("held_out"), "score", predicted
    )
