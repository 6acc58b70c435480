"""Build training sequences from raw documents: filter, deduplicate documents and passages, pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Every stage returns an empty DataFrame when given an
empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import jaccard, queries, substrings
from barwise.sources.workspace import chain


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    If none of the documents have labels, all are kept.
    """
    model = queries.quality_model(spark, docs, sf_dir)
    return docs.where(model.score() >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID in each group.

    Documents with no words or a null ID are not grouped and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a lower-ID document, and drop documents this empties.

    ``n_chars`` is updated to match. Documents with null text or no such passages are unchanged.
    """
    # Make the temporary column name longer than the input column names to avoid a collision.
    report_column = "_".join(["passages", *filter(str.isidentifier, docs.columns)])
    cleaned = substrings.remove_repeated_passages(docs, report=report_column)
    n_removed = F.col(report_column)["n_removed"]
    n_words = F.col(report_column)["n_words"]
    filtered_docs = cleaned.where((n_removed == 0) | (n_removed < n_words))
    if "n_chars" in docs.columns:
        n_chars = F.when(n_removed > 0, F.length("text")).otherwise(F.col("n_chars"))
        filtered_docs = filtered_docs.withColumn("n_chars", n_chars)
    return filtered_docs.drop(report_column)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack rows into 1,024-token sequences, returning chunks with IDs and positions.

    Null or empty text produces only the end token.
    """
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared directory as Parquet."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return chain(queries.read_table(spark, sf_dir, "documents"), steps)
