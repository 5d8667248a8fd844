"""Test that each corpus pipeline stage removes exactly the bad records injected for it."""

import random

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from frostline.llm.jobs import PACKING_TOKENIZER, tokenizer_path
from frostline.runtime import materialize
from tests.llm.corpora import documents, labels, mutate_text, generate_text

FOOTER = "Page {} of the made-up journal, all rights reserved"


def write_data_dir(spark, data_dir, rows, benchmark_text):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels(spark, [(0, 1), (1, None)]).write.parquet(str(data_dir / "labels.parquet"))
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    bodies = [generate_text(rng, 200) for _ in range(14)] + [generate_text(rng, 30_000)]
    item_halves = [generate_text(rng, 12), generate_text(rng, 12)]
    rows = [
        (doc_id, f"{body}\n{FOOTER.format(doc_id)}")
        for doc_id, body in enumerate(bodies)
    ]
    bad_rows_by_stage = {
        "quality_rules": [
            (100, None),
            (101, ""),
            (102, "too short"),
            (103, "echo " * 50),
            (None, generate_text(rng, 50)),
        ],
        "line_dedup": [(200, f"{FOOTER.format(1)}\n" + "Read 5 more")],
        "ngram_jaccard_join": [
            (300, bodies[1]),
            (301, mutate_text(rng, bodies[2], 2)),
            rows[3],
        ],
        "benchmark_decontamination": [
            (400, f"{item_halves[1]} {generate_text(rng, 90)} {item_halves[0]}")
        ],
    }
    rows[4:] = [(doc_id, f"{text}\nRead {doc_id} more") for doc_id, text in rows[4:]]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        rows + sum(bad_rows_by_stage.values(), []),
        " ".join(item_halves),
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        del bad_rows_by_stage[name]
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
            i for i, _ in rows + sum(bad_rows_by_stage.values(), [])
        )
        docs = filtered_df
    assert all(
        row.n_chars == len(row.text) and row.row == "extra" for row in docs.collect()
    )

    token_ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        token_ids_by_doc[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = dict(enumerate(bodies)) | {0: rows[0][1], 4: f"{bodies[4]}\nRead 4 more"}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, None), (2, "")]], ids=["no rows", "no words"]
)
def test_all_stages_handle_empty_input_and_empty_texts(spark, tmp_path, rows):
    data_dir = write_data_dir(spark, tmp_path, rows, None)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 0, *[len(rows)] * 3]
