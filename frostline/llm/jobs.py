"""Jobs that run the corpus operators on a data directory's ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    when,
)

from frostline.errors import MissingInputError
from frostline.llm.decontamination import find_benchmark_matches, flag_contamination
from frostline.llm.documents import read_corpus_table, normalize_whitespace
from frostline.llm.jaccard_join import find_duplicate_clusters
from frostline.llm.line_templates import find_boilerplate, remove_boilerplate
from frostline.llm.packing import pack_documents
from frostline.llm.quality_classifier import score_quality, train_classifier
from frostline.llm.quality_rules import apply_quality_rules
from frostline.llm.sharding import assign_shards
from frostline.llm.shingles import JaccardSimilarity
from frostline.llm.substrings import remove_repeated_passages
from frostline.llm.token_counts import WordPieceCounter, count_tokens
from frostline.llm.warc_reader import read_warc
from frostline.llm.warc_writer import ORIGINAL_PAGE_ID_FIELD, PAGE_ID_FIELD, write_warc
from frostline.runtime import resolve_output_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document's quality with a subword classifier, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and mark as ``kept`` the documents that pass the base rules and the isolation forest."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept", "anomaly")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and count the dropped lines per document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_boilerplate(docs, find_boilerplate(docs), dropped_column="dropped")
    return cleaned.select(
        "doc_id", "text", size("dropped").cast("long").alias("n_dropped_lines")
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    similarity: JaccardSimilarity = JaccardSimilarity(shingle_words=3, threshold=0.9),
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingles, and label each cluster with its smallest id."""
    return find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages that occur in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, in any order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str = ""
) -> DataFrame:
    """Count each document's words and greedily matched word pieces."""
    counter = WordPieceCounter.from_file(
        vocabulary_file or tokenizer_path(WORD_PIECE_VOCABULARY)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), counter)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = "", capacity: int = 2048
) -> DataFrame:
    """Pack documents into training sequences, and return each piece's position and the CRC-32 of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs,
        tokenizer_file or tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        capacity,
    )
    return pieces.drop("ids")


def shard_assignments(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts adjacent."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        "size",
        crc32(coalesce(col("text").cast("binary"), lit(b""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC with deduplicated payloads, then read them back and summarize each record."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    fields = col("fields")
    is_response = fields["warc-type"] == "response"
    declared_bytes = col("http_fields")["content-length"].cast("long")
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, col("payload_digest"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields[ORIGINAL_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )
