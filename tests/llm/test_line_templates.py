"""Test that line deduplication removes boilerplate, preserves prose and matches a brute-force reference."""

import random
import re
from collections import defaultdict

import pytest

from frostline import runtime
from frostline.llm.line_templates import (
    WILDCARD,
    TemplateRules,
    find_boilerplate,
    remove_boilerplate,
)
from frostline.operators import skew
from tests.llm.corpora import (
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    with_edge_case_rows,
    words_of,
)


def brute_force_remove_boilerplate(rows, rules):
    def parse_fields(line):
        tokens = [
            WILDCARD if re.search("[0-9]", word) else word for word in words_of(line)
        ]
        leaf = (len(tokens), *tokens[: rules.leading_tokens])
        return [(leaf, position, token) for position, token in enumerate(tokens)]

    def to_template(line):
        is_constant = [
            token != WILDCARD and support[*key, token] >= rules.min_documents
            for *key, token in parse_fields(line)
        ]
        if sum(is_constant) / len(is_constant) < rules.min_constant_share:
            return " ".join(words_of(line))
        return " ".join(
            word if keep else WILDCARD
            for word, keep in zip(words_of(line), is_constant)
        )

    lines = {
        (i, line)
        for i, text in rows
        if i is not None
        for line in (text or "").split("\n")
        if words_of(line)
    }
    support = defaultdict(int)
    doc_ids_by_template = defaultdict(set)
    for field in (field for _, line in lines for field in parse_fields(line)):
        support[field] += 1
    for doc_id, line in lines:
        doc_ids_by_template[to_template(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_template[to_template(line)] if (doc_id, line) in lines else ()
        return len(ids) < rules.min_documents or (
            rules.keep_first and doc_id == min(ids)
        )

    return to_multiset(
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    )


def find_and_remove_boilerplate(docs, rules):
    return remove_boilerplate(docs, find_boilerplate(docs, rules))


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(0)
    bodies = [f"It was {generate_text(rng, 6)}" for _ in range(12)]
    footer = "Posted by {} on 2025-03-{:02d} in the forum"
    docs = documents(
        spark,
        [
            (i, f"{body}\n\n{footer.format(generate_text(rng, 1), i)}")
            for i, body in enumerate(bodies)
        ],
    )
    boilerplate = find_boilerplate(docs)
    assert boilerplate.templates.select(
        "template", "n_documents", "first_id"
    ).collect() == [("Posted by <*> on <*> in the forum", 12, 0)]
    rows = (
        remove_boilerplate(docs, boilerplate, dropped_column="dropped")
        .orderBy("doc_id")
        .collect()
    )
    assert "Posted by" in rows[0].text and rows[0].dropped == []
    assert [row.text for row in rows[1:]] == [f"{body}\n" for body in bodies[1:]]
    assert all(
        len(row.dropped) == 1 and row.dropped[0].startswith("Posted by")
        for row in rows[1:]
    )


@pytest.mark.parametrize(
    ("rules", "broadcast_rows"),
    [
        (TemplateRules(min_documents=3), 200_000),
        (TemplateRules(1, 4, 0.5, keep_first=False), -1),
    ],
    ids=["broadcast", "shuffled"],
)
def test_boilerplate_removal_matches_brute_force(
    spark, monkeypatch, rules, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)

    def generate_line():
        tokens = rng.choices(
            ["a", "b", "é", "7", "x9", WILDCARD, generate_text(rng, 1)],
            k=rng.randint(0, 5),
        )
        return (
            rng.choice(["", " "])
            + rng.choice([" ", "\t", " \x0b "]).join(tokens)
            + rng.choice(["", "\r"])
        )

    rows = with_edge_case_rows(
        "\n".join([*(generate_line() for _ in range(6)), "on every page"])
        for _ in range(80)
    )
    docs = documents(spark, rows + [(rows[1][0], "on every page\nunder a used id")])
    result = find_and_remove_boilerplate(docs, rules)
    assert result.columns == docs.columns
    assert to_multiset(
        result.select("doc_id", "text")
    ) == brute_force_remove_boilerplate(docs.select("doc_id", "text").collect(), rules)


def test_lines_repeated_within_one_document_are_not_boilerplate(spark):
    rows = [(1, "the same line\n" * 50)] * 20
    assert to_multiset(
        find_and_remove_boilerplate(documents(spark, rows), TemplateRules()).select(
            "doc_id", "text"
        )
    ) == to_multiset(rows)


def test_processes_long_lines_and_texts_without_truncation(spark):
    rng = random.Random(2)
    long_line = generate_text(rng, 50_000)
    many_lines = "\n".join(generate_text(rng, 3) for _ in range(20_000))
    rows = [
        (i, f"{long_line} {ending}\n{many_lines}\n{ending}")
        for i, ending in enumerate(["first", "second"])
    ]
    result = dict(
        find_and_remove_boilerplate(
            documents(spark, rows), TemplateRules(min_documents=2)
        )
        .select("doc_id", "text")
        .collect()
    )
    assert result == {0: rows[0][1], 1: "second"}


def test_removes_any_number_of_lines_per_document(spark):
    lines = generate_text(random.Random(3), 200_000, vocabulary=10**15).split()
    rows = [
        (count, "\n".join([*lines[:count], f"own{count}"]))
        for count in (*range(35), 64, 65, 1024, len(lines))
    ]
    result = find_and_remove_boilerplate(
        documents(spark, [(-1, "\n".join(lines)), *rows]),
        TemplateRules(min_documents=2),
    )
    assert to_multiset(
        result.where("doc_id >= 0").select("doc_id", "text")
    ) == to_multiset((i, f"own{i}") for i, _ in rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_and_remove_boilerplate(documents(spark, []), TemplateRules()).collect()
        == []
    )


def test_plans_contain_no_python_udfs(spark, sample_dir, monkeypatch):
    plans, original_write = [], runtime._write_scratch
    monkeypatch.setattr(
        runtime,
        "_write_scratch",
        lambda df: plans.append(get_executed_plan(df)) or original_write(df),
    )
    plans.append(
        get_executed_plan(
            find_and_remove_boilerplate(
                spark.read.parquet(f"{sample_dir}/documents.parquet"), TemplateRules()
            )
        )
    )
    assert len(plans) > 5 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian", "".join(plans)
    )
