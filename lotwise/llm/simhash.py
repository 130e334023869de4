"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from lotwise.functions.columns import ColumnOrName
from lotwise.llm.frames import to_working_frame, content_hash, restore_columns
from lotwise.llm.pigeonring import BUCKET_ROWS, hamming_components, with_component_root
from lotwise.llm.text import utf8
from lotwise.operators.joins import lookup_join
from lotwise.sources.scratch import materialize, materialized, release


def simhash(text: ColumnOrName, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Every occurrence counts.
    A shorter text forms a single shingle, and null texts and texts without words have a fingerprint of zero.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(data.as_py()) for data in texts], pa.int64()
        )

    return fingerprints(utf8(text))


def with_components(
    df: DataFrame,
    max_distance: int = 4,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add `component_id`: the smallest id reachable through fingerprints at most `max_distance` bits apart.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons. A row with a null id still connects
    other rows, and its component id is null only if no member has an id. A row with a null fingerprint gets a null
    component id. Sharing an id does not connect rows. `bucket_rows` only limits the work per task.
    Empty input returns no rows. Output columns overwrite input columns of the same name; all others are preserved.
    """
    working_df = materialize(
        to_working_frame(df, id=id_column, fingerprint=fingerprint_column), bulky=True
    )
    representatives_df = _find_representatives(working_df, max_distance, bucket_rows)
    labelled_df = lookup_join(
        working_df, representatives_df, ["fingerprint"], "left", rows_column="rows"
    )
    return restore_columns(labelled_df, df, component_id=col("leader.id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per connected component of near duplicates: the one with the smallest id, nulls last.

    Null texts and texts without words are all treated as duplicates of each other. Ties are broken by content hash.
    Texts are never truncated, empty input returns no rows, and all columns are preserved regardless of name.
    """
    working_df = to_working_frame(
        docs, id=id_column, fingerprint=simhash(text_column, shingle_words)
    )
    working_df = materialize(
        working_df.withColumn("tie", content_hash(docs)), bulky=True
    )
    representatives_df = _find_representatives(
        working_df, max_distance, BUCKET_ROWS
    ).where(col("fingerprint") == col("leader.fingerprint"))
    # Serialize the key to a string so the window and the join share one shuffle of the documents.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    candidates_df = (
        working_df.withColumn("key", to_json(_dedup_sort_key()))
        .withColumn("copy", row_number)
        .where(col("copy") == 1)
    )
    return restore_columns(
        candidates_df.join(
            representatives_df.select(to_json("leader").alias("key")),
            "key",
            "left_semi",
        ),
        docs,
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("id").alias("has_no_id"), "id", "fingerprint")


def _find_representatives(
    working_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with its row count (`rows`) and component representative (`leader`)."""
    non_null_df = working_df.where(isnotnull("fingerprint"))
    distinct_df = non_null_df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    with materialized(distinct_df) as fingerprints_df:
        star_edges_df = hamming_components(
            fingerprints_df.select("fingerprint"), max_distance, bucket_rows
        )
        with materialized(
            with_component_root(fingerprints_df, star_edges_df)
        ) as members_df:
            components_df = members_df.groupBy("root").agg(
                F.min(_dedup_sort_key()).alias("leader"), count("*").alias("size")
            )
            joined_df = lookup_join(
                members_df, components_df, ["root"], rows_column="size"
            )
            representatives_df = materialize(
                joined_df.select("fingerprint", "rows", "leader")
            )
    release(star_edges_df)
    return representatives_df
