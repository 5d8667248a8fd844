"""Boilerplate line removal with a log-template parse tree, using only built-in Spark functions.

The tree has a fixed depth, as in He et al., "Drain" (2017): a line is routed by its token count and then by its
leading tokens. Drain compares each line with the templates built from earlier lines in its leaf. Here each leaf is
aggregated as a whole, so line order does not matter: a token stays in the template if enough documents have it at
that position in that leaf, and becomes a wildcard otherwise. Tokens containing a digit are masked up front.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from frostline.llm.documents import wrap_rows, select_id_and_text, normalize_whitespace
from frostline.operators.skew import lookup_join
from frostline.runtime import materialize, scratch_tables

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a line as boilerplate.

    The line's template must occur in at least ``min_documents`` documents, and at least ``min_constant_share`` of its
    tokens must be constant, so prose that merely shares a prefix is kept. Below that share, the line itself is used
    as the template. With ``keep_first``, the document with the smallest id keeps its lines, so every template still
    occurs in the corpus.
    """

    leading_tokens: int = 2
    min_documents: int = 10
    min_constant_share: float = 0.6
    keep_first: bool = True


@dataclass(frozen=True)
class Boilerplate:
    """Each recurring ``template`` with its ``n_documents`` and ``first_id``, and the matching ``lines`` to drop."""

    templates: DataFrame
    lines: DataFrame


def _mask_numeric_tokens(line: Column) -> Column:
    return regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", WILDCARD)


def _leaf_hash(line: Column, rules: TemplateRules) -> Column:
    """Hash the path of a whitespace-normalized line through the parse tree."""
    num_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return xxhash64(
        num_spaces,
        _mask_numeric_tokens(substring_index(line, " ", rules.leading_tokens)),
    )


def _explode_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-blank line's ``doc_id``, ``line_hash`` (of the raw line), normalized ``line`` and ``leaf``."""
    docs_with_id = select_id_and_text(docs).filter(isnotnull("doc_id"))
    return (
        docs_with_id.select(
            "doc_id", explode_outer(split("text", "\n")).alias("written")
        )
        .filter(col("written").rlike(r"\S"))
        .select(
            "doc_id",
            xxhash64("written").alias("line_hash"),
            normalize_whitespace(col("written")).alias("line"),
        )
        .withColumn("leaf", _leaf_hash(col("line"), rules))
    )


def _find_frequent_keys(df: DataFrame, key: str, rules: TemplateRules) -> DataFrame:
    """Return the ``key`` values found in at least ``min_documents`` documents, with ``n_documents`` and ``first_id``."""
    doc_counts = df.select(key, "doc_id").distinct().groupBy(key)
    doc_counts = doc_counts.agg(
        count("*").alias("n_documents"), F.min("doc_id").alias("first_id")
    )
    return doc_counts.filter(col("n_documents") >= rules.min_documents)


def _extract_templates(
    lines: DataFrame, rules: TemplateRules, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the ``template`` for each distinct ``line_hash``."""
    distinct_lines = store(
        lines.groupBy("leaf", "line_hash", "line").agg(
            count_distinct("doc_id").alias("n_documents")
        )
    )
    tokens = posexplode(split(_mask_numeric_tokens(col("line")), " ")).alias(
        "position", "token"
    )
    fields = distinct_lines.select("leaf", "line_hash", "n_documents", tokens)
    fields = fields.withColumn("field", xxhash64("leaf", "position", "token"))
    support = (
        fields.filter(col("token") != WILDCARD)
        .groupBy("field")
        .agg(F.sum("n_documents").alias("support"))
    )
    constant_fields = store(support.filter(col("support") >= rules.min_documents))

    template_token = struct(
        "position",
        when(isnull("support"), WILDCARD).otherwise(col("token")).alias("token"),
    )
    patterns = (
        lookup_join(fields, constant_fields, ["field"], ["line_hash"], "left")
        .groupBy("line_hash")
        .agg(
            array_join(sort_array(collect_list(template_token))["token"], " ").alias(
                "pattern"
            ),
            (count("support") / count("*") >= rules.min_constant_share).alias(
                "is_specific"
            ),
        )
    )
    template = when(col("is_specific"), col("pattern")).otherwise(col("line"))
    return distinct_lines.join(patterns, "line_hash").select(
        "line_hash", template.alias("template")
    )


def find_boilerplate(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> Boilerplate:
    """Find the templates that recur across documents and the matching lines to drop.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines, null texts and rows with a null id are
    skipped. Rows that share an id count as one document. Other columns are ignored.
    """
    lines = _explode_lines(docs, rules)
    with scratch_tables() as store:
        # A template can only be frequent if its leaf is, so lines in other leaves need not be tokenized.
        frequent_leaves = store(
            _find_frequent_keys(lines, "leaf", rules).select("leaf")
        )
        candidates = store(lookup_join(lines, frequent_leaves, ["leaf"], ["doc_id"]))
        templates = materialize(
            _extract_templates(candidates, rules, store).withColumn(
                "template_id", xxhash64("template")
            )
        )
        parsed = lookup_join(
            candidates.select("doc_id", "line_hash"),
            templates.drop("template"),
            ["line_hash"],
            ["doc_id"],
        )
        frequent_templates = materialize(
            _find_frequent_keys(parsed, "template_id", rules)
        )
        lines_to_drop = lookup_join(
            parsed, frequent_templates, ["template_id"], ["doc_id"]
        )
        if rules.keep_first:
            lines_to_drop = lines_to_drop.filter(col("doc_id") > col("first_id"))
        return Boilerplate(
            templates=frequent_templates.join(
                templates.drop("line_hash").distinct(), "template_id"
            ),
            lines=materialize(
                lines_to_drop.select("doc_id", "line_hash", "template_id")
            ),
        )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check if a non-empty ascending array contains a value. Uses binary search, since it runs once per line."""

    def advance(position: Column, bit: Column) -> Column:
        next_position = position + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_position) <= value, next_position).otherwise(
            position
        )

    bits = sequence(log2(array_size(sorted_array)).cast("int"), lit(0))
    return get(sorted_array, aggregate(bits, lit(0), advance)) == value


def remove_boilerplate(
    docs: DataFrame, boilerplate: Boilerplate, dropped_column: str | None = None
) -> DataFrame:
    """Remove the ``boilerplate`` lines from each document, preserving all rows, columns and null texts.

    If ``dropped_column`` is set, the lines removed from each row are added in a column of that name.
    """
    hashes = sort_array(collect_set("line_hash"))
    # Most documents contain boilerplate, so this side of the join grows with the corpus and is never broadcast.
    hashes_by_doc = (
        boilerplate.lines.groupBy("doc_id").agg(hashes.alias("unwanted")).hint("merge")
    )
    text = col("row.text").cast("string")
    raw_lines = split(make_valid_utf8(text), "\n")

    def is_boilerplate(line: Column) -> Column:
        return _sorted_array_contains(col("unwanted"), xxhash64(line))

    cleaned_text = array_join(
        F.filter(raw_lines, lambda line: ~is_boilerplate(line)), "\n"
    )
    row = col("row").withField(
        "text", when(isnull("unwanted"), text).otherwise(cleaned_text)
    )
    if dropped_column:
        dropped_lines = when(isnull("unwanted"), array()).otherwise(
            F.filter(raw_lines, is_boilerplate)
        )
        row = row.withField(dropped_column, dropped_lines)
    return (
        wrap_rows(docs)
        .join(hashes_by_doc, "doc_id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
