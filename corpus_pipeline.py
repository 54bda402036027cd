"""Build a tokenized training mixture from raw documents using five `tillbook.llm` stages.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages except
the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.byte_bpe import encode_texts
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.language_id import fit_dictionaries, identify_languages
from tillbook.llm.mixing import explode_mixture
from tillbook.llm.pii import pseudonymize_pii
from tillbook.llm.queries import (
    get_production_key,
    production_mixture,
    load_production_ranks,
    read_table,
)
from tillbook.session import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on the labelled documents, relabel every document, and drop rejected rows.

    Texts that are null or contain no letters are rejected. If no document has a label, all rows are rejected.
    """
    accepted_df = identify_languages(docs, fit_dictionaries(docs)).filter(
        "NOT rejected"
    )
    return accepted_df.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), threshold=0.8, shingle_words=5
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No documents are dropped."""
    pseudonymized_df = pseudonymize_pii(docs, get_production_key(spark))
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixture. Repeated rows share the same id."""
    return explode_mixture(production_mixture(docs)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids."""
    return encode_texts(docs, load_production_ranks()).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("jaccard_dedup", deduplicate),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to Parquet for the next stage to read.

    Results are written under `output`, which must not contain a previous run, or by default under
    `spark.checkpoint.dir`.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
