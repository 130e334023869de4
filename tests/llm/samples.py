"""Sample data and helpers for the tests. All texts, pages and hosts are synthetic."""

import random

from pyspark.sql.functions import lit

from lotwise.sources.tables import literal_table

_HEADS = "ka lo mi nu pe ra si tu vé wö 日 €".split()
_TAILS = "b cd efg h ij k lmn".split()
VOCABULARY = [prefix + suffix for prefix in _HEADS for suffix in _TAILS]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "nul\x00byte and\xa0no-break\u2003space here now",
    "🙂 " * 40,
]

# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_salt _key0 _rows _hash carried_0 carried_1 id size lane tie slice block spans text_hash rows root leader copy "
    "page layout fit weight group stratum passed vector a.b `"
).split()


def random_text(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def make_documents(spark, rows):
    return literal_table(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit(f"extra {name}").alias(name) for name in extra_cols))


def assert_conflicting_columns_preserved(rows, exclude=()):
    assert rows
    for row in rows:
        assert all(
            row[name] == f"extra {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in exclude
        )


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
