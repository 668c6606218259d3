"""Predefined queries that run the corpus operators over a data directory, and their shared settings.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads full tables and untruncated texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from barloom.llm import bpe, language_model, mixing, simhash, toxicity
from barloom.llm.columns import attach
from barloom.llm.embedding_dedup import near_duplicate_vectors
from barloom.llm.token_counts import count_by_section
from barloom.llm.vocabulary import Vocabulary
from barloom.scratch import materialize, scratch_folder
from barloom.sources.tables import load_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
MIN_COSINE_SIMILARITY = 0.95
TOXICITY_THRESHOLD = 0.7


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        load_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    docs = load_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size")),
        "sizes",
    )
    mixed = mixing.with_copies(doc_sizes, standard_mix_plan(doc_sizes, col("size")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = _fold(7) == 2
    model = language_model.train(
        docs.where(~is_held_out), scratch_folder(spark, "language_model")
    )
    scores = language_model.score(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels from training."""
    scored = toxicity.with_toxicity(
        load_table(spark, data_dir, "documents"),
        standard_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        predicted,
        "toxic_spans",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = with_tokens_and_digests(load_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-paragraph token counts."""
    token_counts = count_by_section(
        load_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return token_counts.select(
        "doc_id", "n_tokens", "crossing_tokens", "outside_tokens", "sections"
    )


def standard_mix_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Build a plan with source weights cycling 5, 2, 1, a budget of 150% of the corpus, and at most 2x upsampling."""
    return mixing.build_mix_plan(docs, size, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


def standard_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir`` whose labels are not held out."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(
        ~_has_held_out_label() & col("toxic").isNotNull()
    ).select("doc_id", "toxic")
    train_docs = docs.select("doc_id", "text").where(~_has_held_out_label())
    return toxicity.fit_toxicity(
        attach(train_docs, col("doc_id"), train_labels, spread_by=col("text"))
    )


def with_tokens_and_digests(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 digests of the ids (32-bit little-endian) and decoded bytes."""
    columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.round_trip(docs, Vocabulary.load())
        .withColumns(columns)
        .drop("packed_ids", "decoded")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _has_held_out_label() -> Column:
    return _fold(3) == 1
