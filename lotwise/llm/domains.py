"""A naive Bayes classifier that assigns domain probabilities to documents. Training and inference use Spark SQL."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    create_map,
    exp,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.llm.text import let, split_words


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model that stores the log probability of each word hash bucket per domain."""

    log_chances: dict[str, list[float]]

    def classify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `n_tokens`, the word count of the full text, and `posteriors`, a map from domain to probability.

        The prior over domains is uniform. Words in a text are far from independent, so the log-likelihood is divided
        by the square root of the word count. Null texts and texts with no words get a uniform posterior. If the
        classifier has no domains, the map is empty.
        """

        def build_prediction(buckets: Column) -> Column:
            posteriors = (
                self._posteriors(buckets)
                if self.log_chances
                else create_map().cast("map<string, double>")
            )
            return struct(
                size(buckets).cast("long").alias("n_tokens"),
                posteriors.alias("posteriors"),
            )

        num_buckets = max(map(len, self.log_chances.values()), default=1)
        prediction = let(
            transform(
                split_words("text"), lambda word: _hash_bucket(word, num_buckets)
            ),
            build_prediction,
        )
        classified_df = to_working_frame(docs, text=text_column).select(
            "*", inline(array(prediction))
        )
        return restore_columns(classified_df, docs, "n_tokens", "posteriors")

    def _posteriors(self, buckets: Column) -> Column:
        def score_domain(log_probs: Sequence[float]) -> Column:
            # Passing the lookup table as a string takes one JVM call, and the optimizer constant-folds it.
            lookup = split(lit(",".join(map(str, log_probs))), ",").cast(
                "array<double>"
            )
            log_likelihood = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + lookup[bucket]
            )
            return log_likelihood / sqrt(greatest(size(buckets), lit(1)))

        probabilities = let(
            array(*map(score_domain, self.log_chances.values())), _softmax
        )
        return map_from_arrays(lit(list(self.log_chances)), probabilities)


def fit_domain_classifier(
    docs: DataFrame,
    labeled_df: DataFrame,
    domains: Sequence[str],
    max_training_docs: int = 5_000,
    num_buckets: int = 4_096,
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "domain",
) -> DomainClassifier:
    """Fit a classifier on the full texts of at most `max_training_docs` IDs, sampled from `labeled_df` by hash.

    Labels with a null ID, or with a domain that is null or not in `domains`, are ignored. Labels are deduplicated,
    and a document with two labels contributes to both domains. Domains with no training words are omitted.
    """
    labels = labeled_df.select(
        col(id_column).alias("id"), col(domain_column).cast("string").alias("domain")
    )
    labels = labels.where(
        isnotnull("id") & col("domain").isin(list(domains))
    ).distinct()
    sample_df = labels.orderBy(xxhash64("id"), "id", "domain").limit(max_training_docs)
    texts_df = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).join(broadcast(sample_df), "id")
    words_df = texts_df.select("domain", explode(split_words("text")).alias("word"))
    counts_df = words_df.groupBy(
        "domain", _hash_bucket(col("word"), num_buckets).alias("bucket")
    ).count()

    # Collects at most one row per domain and bucket. Counts start at 1 (Laplace smoothing) to avoid zero probabilities.
    bucket_counts = {}
    for domain, bucket, count in counts_df.collect():
        bucket_counts.setdefault(domain, [1] * num_buckets)[bucket] += count
    return DomainClassifier(
        {
            domain: _log_probabilities(bucket_counts[domain])
            for domain in domains
            if domain in bucket_counts
        }
    )


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return pmod(F.hash(word), lit(num_buckets))


def _log_probabilities(counts: Sequence[int]) -> list[float]:
    total = sum(counts)
    return [round(math.log(count / total), 4) for count in counts]


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        return transform(
            exp_scores,
            lambda value: value
            / aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x),
        )

    return let(
        transform(scores, lambda score: exp(score - array_max(scores))), normalize
    )
