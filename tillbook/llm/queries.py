"""Queries that run each operator with its production settings on a full table from a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id, embedding, label) and
`pages` (page_id, url, html). Some queries return digests instead of the operator's output texts or token ids.
"""

import logging
import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.backoff_scores import stupid_backoff_scores
from tillbook.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from tillbook.llm.embedding_dedup import cosine_components
from tillbook.llm.jaccard_join import jaccard_components
from tillbook.llm.language_id import fit_dictionaries, identify_languages
from tillbook.llm.mixing import plan_mixture, word_count
from tillbook.llm.pii import pseudonymize_pii
from tillbook.llm.style_tree import extract_main_text
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.operators.materialize import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Spark redacts configs with "secret" in their name from its logs.
SECRET_CONF_KEY = "spark.tillbook.pii.secret"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_production_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the BPE vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {RANKS_FILE}"
        )
    return read_ranks(Path(folder) / RANKS_FILE)


def get_production_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, falling back to an insecure hardcoded key."""
    if key := spark.conf.get(SECRET_CONF_KEY, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so stand-ins can be traced back by guessing", SECRET_CONF_KEY
    )
    return "not a secret"


def production_mixture(docs: DataFrame, size_col: str | None = None) -> DataFrame:
    """Plan a mixture with source weights cycling through 5, 2 and 1, a 150% word budget and at most two passes."""
    return plan_mixture(
        docs,
        lambda sources: cycle((5, 2, 1)),
        budget=1.5,
        max_passes=2,
        size_col=size_col,
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their 5-word shingles, at a threshold of 0.8."""
    return jaccard_components(
        read_table(spark, folder, "documents"), threshold=0.8, shingle_words=5
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    ranks = load_production_ranks(tokenizer_dir)
    encoded = encode_texts(read_table(spark, folder, "documents"), ranks, as_bytes=True)
    return decode_tokens(encoded, ranks).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a SHA-256 digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=13
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words `production_mixture` samples from each document, with its source's size and target."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return production_mixture(materialize(sizes), size_col="size").selectExpr(
        "doc_id",
        "size",
        "quotas[0].source_size AS source_size",
        "quotas[0].target AS target",
        "taken",
        "source",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and cluster, linking same-label vectors at a cosine similarity threshold of 0.98."""
    return cosine_components(
        read_table(spark, folder, "embeddings"), threshold=0.98, label_col="label"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from dictionary fitting to measure accuracy."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predicted = identify_languages(docs, fit_dictionaries(docs.filter("NOT held_out")))
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return stupid_backoff_scores(
        read_table(spark, folder, "documents"), order=3, backoff=0.4
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII mentions found."""
    pseudonymized = pseudonymize_pii(
        read_table(spark, folder, "documents"), get_production_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_entities", "entity_kinds")
