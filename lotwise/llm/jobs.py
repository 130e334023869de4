"""One job per operator, run on the tables in a corpus directory.

The jobs return a compact summary of every row, with digests in place of large outputs. Use the operators directly to
get the full texts, spans and token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    unhex,
)

from lotwise.llm import corpus
from lotwise.llm.corpus import read_corpus_table
from lotwise.llm.mixing import mix_domains
from lotwise.llm.neighbours import build_index, find_nearest_neighbours, tune_relaxation
from lotwise.llm.packing import pack_pieces
from lotwise.llm.quality import SIGNALS, evaluate_quality, with_signals
from lotwise.llm.repeats import remove_repeated_bytes, remove_repeated_words
from lotwise.llm.sharding import assign_shards
from lotwise.llm.simhash import simhash, with_components
from lotwise.llm.style_tree import extract_main_text
from lotwise.llm.text import url_path, utf8, split_words
from lotwise.llm.tokens import tokenize_into_pieces
from lotwise.llm.url_filter import filter_urls
from lotwise.operators.joins import lookup_join

# Size of the length field stored with each document's text.
_RECORD_HEADER_BYTES = 8


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, min_recall: float = 0.97
) -> DataFrame:
    """Find the nearest neighbours, among all other embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.where(col("vec_id") % 100 == 0)
    return find_nearest_neighbours(
        index, queries, k, tune_relaxation(index, queries, k, min_recall)
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clustered = with_components(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        max_distance,
    )
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and token id checksum for every piece of every document."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack any DataFrame of documents, with the same output as `pack_documents`."""
    pieces = tokenize_into_pieces(
        docs, corpus.get_tokenizer_path(tokenizer_dir), corpus.SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), corpus.SEQUENCE_TOKENS
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = corpus.SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = utf8("text")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(records, "size", "digest", shards=shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def judge_documents(
    spark: SparkSession, data_dir: str, max_false_rejection: float = 0.05
) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    signals_df = with_signals(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "lang", *SIGNALS
    )
    evaluated = evaluate_quality(
        signals_df,
        read_corpus_table(spark, data_dir, "labels"),
        "lang",
        max_false_rejection,
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", "strictness", "broken_rules"
    )


def mix_documents(
    spark: SparkSession, data_dir: str, max_rate: float = 1.0
) -> DataFrame:
    """Return each document's language posteriors, plus its sampling rate and copy count for the target language mix."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_docs = corpus.with_language_posteriors(docs, labels).select(
        "doc_id", "source", "lang", "n_tokens", "posteriors"
    )
    return mix_domains(scored_docs, corpus.LANGUAGE_WEIGHTS, max_rate=max_rate)


def cut_repeated_words(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count the words removed from each document as duplicates of passages in earlier ones, and hash the rest."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    words_df = deduplicated.select(
        "doc_id", "n_removed", split_words("kept_text").alias("words")
    )
    digest = sha2(array_join("words", " "), 256).alias("kept_sha256")
    return words_df.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        digest,
    )


def cut_repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 50
) -> DataFrame:
    """Count the bytes removed from each document as duplicates of substrings in earlier ones, and hash the rest."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length
    ).select(
        "doc_id",
        (length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def judge_urls(
    spark: SparkSession, data_dir: str, max_bad_share: float = 0.4
) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's share of bad pages.

    The number at the end of a page's path is its document id. A page counts as bad if that document is labelled as
    toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_id = (
        regexp_extract(url_path("url"), r"/(\d+)(?:/|\.\w+)?$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    url_labels = lookup_join(
        pages.select("url", doc_id).dropna(), doc_labels, ["doc_id"]
    )
    return filter_urls(
        pages.select("page_id", "url"), url_labels, corpus.URL_RULES, max_bad_share
    ).drop("url")
