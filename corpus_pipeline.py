"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains the labels.
All stages but the last preserve their input columns, including any beyond `doc_id`, `text`, `lang` and `n_chars`.
Texts of any length are processed without truncation, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lotwise.llm.corpus import (
    LANGUAGE_WEIGHTS,
    read_corpus_table,
    with_language_posteriors,
)
from lotwise.llm.jobs import build_packing_plan
from lotwise.llm.mixing import mix_domains, explode_copies
from lotwise.llm.quality import evaluate_quality, with_signals
from lotwise.llm.repeats import remove_repeated_bytes
from lotwise.llm.simhash import drop_near_duplicates
from lotwise.sources.scratch import materialize_from, release

_STAGE_INPUT_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    working_df = _alias_passthrough_columns(docs)
    evaluated_df = evaluate_quality(
        with_signals(working_df), read_corpus_table(spark, sf_dir, "labels")
    )
    return evaluated_df.where("kept").select(working_df.columns).toDF(*docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a document with a smaller ID, and drop documents this empties.

    Documents with nothing removed pass through unchanged, including null texts, empty texts and duplicate rows.
    """
    working_df = _alias_passthrough_columns(docs)
    is_modified = col("n_removed") > 0
    length = when(is_modified, F.length("kept_text")).otherwise(col("n_chars"))
    deduped_df = remove_repeated_bytes(working_df, min_length=50).where(
        ~is_modified | (col("kept_text") != "")
    )
    return (
        deduped_df.withColumns({"text": col("kept_text"), "n_chars": length})
        .select(working_df.columns)
        .toDF(*docs.columns)
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement so that each language has its target share of the word count.

    Languages are inferred from the text, so `lang` may be null. Rows with the same ID use the same random draw.
    """
    working_df = _alias_passthrough_columns(docs)
    classified_df = with_language_posteriors(
        working_df, read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        explode_copies(mix_domains(classified_df, LANGUAGE_WEIGHTS))
        .select(working_df.columns)
        .toDF(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk, with its sequence and offset. A null or empty text becomes one EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_from(partial(stage, spark, docs, sf_dir), bulky=True)
        release(previous_docs)
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no stage reads, so that operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _STAGE_INPUT_COLUMNS else f"other_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
