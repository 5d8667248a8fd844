"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory containing ``labels`` and
``benchmark``. All stages but the last preserve the input columns. The first stage drops rows with a null ``doc_id``,
and the third deduplicates by id. The first and fourth filter each row on its own text, so they never shuffle text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length

from frostline.llm.decontamination import decontaminate
from frostline.llm.documents import read_corpus_table, deduplicate_by_id, exclude_ids
from frostline.llm.jaccard_join import find_duplicate_clusters
from frostline.llm.jobs import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, tokenizer_path
from frostline.llm.line_templates import find_boilerplate, remove_boilerplate
from frostline.llm.packing import pack_documents
from frostline.llm.quality_rules import QualityRules, compute_rule_statistics
from frostline.llm.shingles import JaccardSimilarity
from frostline.runtime import materialize, scratch_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the isolation forest, including those with null or empty text."""
    rules = QualityRules.fit(
        compute_rule_statistics(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return rules.accepted(docs.filter(isnotnull("doc_id")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents that end up blank, and recompute ``n_chars`` if present."""
    cleaned = remove_boilerplate(docs, find_boilerplate(docs)).filter(
        col("text").rlike(r"\S")
    )
    if length_type := dict(docs.dtypes).get("n_chars"):
        return cleaned.withColumn("n_chars", length("text").cast(length_type))
    return cleaned


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    clusters = find_duplicate_clusters(
        docs, JaccardSimilarity(shingle_words=5, threshold=0.8)
    )
    return deduplicate_by_id(
        exclude_ids(docs, clusters.filter(col("doc_id") != col("component_id")))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item. Documents with null or empty text are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, returning one row per chunk with its ids."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables() as checkpoint:
        for stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
