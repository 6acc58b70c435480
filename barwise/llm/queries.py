"""Jobs that run each operator on a full table, given a Spark session and a data directory.

Jobs that need a tokenizer take its directory, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import decontamination, manifest, simhash, warc
from barwise.llm.byte_bpe import ByteBpe
from barwise.llm.jaccard import find_similar_groups
from barwise.llm.language_model import train_language_model
from barwise.llm.lexical_search import top_documents
from barwise.llm.packing import pack_documents
from barwise.llm.pivots import quantise_vector, top_inner_products
from barwise.llm.quality import QualityModel, fit_quality_model
from barwise.llm.substrings import remove_repeated_passages
from barwise.llm.token_counts import token_count
from barwise.sources.workspace import materialise, resolve_output_dir

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 4096
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit ``labels.quality`` on an 80% split of the ids, with size bucket as the only metadata."""
    labels = read_table(spark, data_dir, "labels").where(~is_in_fold(0, 5))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(docs, labels, metadata=["floor(log2(octet_length(text)))"])


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return pieces with token ids and checksums."""
    pieces = pack_documents(
        docs, _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fingerprint_classes(
    spark: SparkSession, data_dir: str, *, radius: int = simhash.RADIUS
) -> DataFrame:
    """Compute each document's SimHash and cluster near-duplicates by Hamming distance."""
    docs = read_table(spark, data_dir, "documents")
    hashed = materialise(
        docs.select("doc_id", simhash.fingerprint("text").alias("fingerprint"))
    )
    return simhash.with_near_duplicate_class(hashed, radius)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document for quality, and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(spark, docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", is_in_fold(0, 5).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def normalise_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite a directory's web archives with one gzip member per record, and index each."""
    return warc.normalise_archives(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the top ``k`` other vectors by quantised inner product for every 50th id."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over the token limit."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count(
            "text", _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
        ).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds, and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 7)
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    bpe = ByteBpe.load(_resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return the position of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "passages.n_words", "passages.n_removed", digest)


def benchmark_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return top_documents(docs, items, k)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = decontamination.WINDOW
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = decontamination.mark_contamination(
        docs.select("doc_id", "text"), items, window
    )
    item_ids = F.col("contamination.item_ids")
    item_ids_csv = F.array_join(F.sort_array(item_ids.cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def decontaminated_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = decontamination.WINDOW,
    max_share: float = decontamination.MAX_CONTAMINATION_RATIO,
    recheck: bool = False,
) -> DataFrame:
    """Remove benchmark passages, and drop documents whose contamination exceeds ``max_share``.

    With ``recheck``, also drop documents in which the removal creates a new benchmark match.
    """
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.decontaminate(
        docs, items, window, max_share, recheck=recheck
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with a single Merkle root and an inclusion proof for each document."""
    return manifest.build_manifest(read_table(spark, data_dir, "documents"))


def dataset_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest_dir: str = "",
    root: str | None = None,
) -> DataFrame:
    """List the documents that were modified, added or removed since a manifest was saved.

    The manifest is read from ``manifest_dir``, or by default from the ``manifest`` table in
    ``data_dir``. If its original Merkle ``root`` is given, the job fails when the manifest's own
    leaves have been modified.
    """
    saved = spark.read.parquet(manifest_dir or f"{data_dir}/manifest.parquet")
    return manifest.diff_against_manifest(
        read_table(spark, data_dir, "documents"), saved, root=root
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


JOBS = {
    job.__name__: job
    for job in (
        fingerprint_classes,
        near_duplicate_groups,
        quality_scores,
        normalise_archives,
        nearest_embeddings,
        token_counts,
        language_model_scores,
        byte_bpe_round_trip,
        packed_sequences,
        repeated_passages,
        benchmark_neighbours,
        benchmark_contamination,
        decontaminated_documents,
        dataset_manifest,
        dataset_changes,
    )
}
