"""Corpus table access and preprocessing settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.llm.domains import fit_domain_classifier
from lotwise.llm.url_filter import UrlRule
from lotwise.sources.files import child_path

SEQUENCE_TOKENS = 2_048
SHARDS = 24

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(child_path(data_dir, f"{name}.parquet"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def with_language_posteriors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `n_tokens` and `posteriors` over the target languages, using a classifier fit on documents in `labels`."""
    labeled_df = docs.select("doc_id", col("lang").alias("domain")).join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )
    return fit_domain_classifier(docs, labeled_df, list(LANGUAGE_WEIGHTS)).classify(
        docs
    )
