"""Pipeline from raw documents to token ids: toxicity filtering, near-deduplication, source mixing and tokenization.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the data directory. Its output
is materialized to shared storage and read back as the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import mixing, queries, simhash, toxicity
from barloom.scratch import materialize
from barloom.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``. Empty texts are kept."""
    return toxicity.drop_toxic(
        docs, queries.standard_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, keeping its id, to approximate the target source mix."""
    return mixing.apply_mix_plan(
        docs, queries.standard_mix_plan(docs, mixing.word_count("text"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add SHA-256 digests of the token ids and the decoded bytes."""
    encoded_df = queries.with_tokens_and_digests(docs)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
