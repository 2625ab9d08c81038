"""End-to-end tests that each stage is applied and all remaining documents are packed."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_labelled_sentences,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

FOOTER = "All rights reserved by a made-up site"
QUESTION = generate_text(77, 25)


def test_each_stage_removes_expected_content(spark, tmp_path):
    sentences, labels = generate_labelled_sentences()
    site_rows = [
        (500 + n, f"{generate_text(500 + n, 60)}\n{FOOTER}", "xx", "site")
        for n in range(8)
    ]
    # Document 600 becomes a duplicate only after the footer is removed from document 500.
    bad_rows = [
        (600, generate_text(500, 60)),
        (601, f"{generate_text(8, 50)} {QUESTION}"),
        (602, "Stupid idiot."),
    ]
    rows = sentences + site_rows + bad_rows + build_edge_case_rows()
    folder = write_corpus(tmp_path, labels=labels, benchmark=[(1, QUESTION)])
    docs_df = with_conflicting_columns(create_df(spark, rows))
    docs_df.write.mode("overwrite").parquet(f"{folder}/documents.parquet")

    sequences = corpus_pipeline.run(spark, folder, str(tmp_path / "out")).collect()

    *filter_stages, _ = (name for name, _ in corpus_pipeline.STAGES)
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name in filter_stages
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_outputs)
    stage_outputs = [stage_df.collect() for stage_df in stage_outputs]
    id_counts = [
        Counter(row[0] for row in stage_rows) for stage_rows in (rows, *stage_outputs)
    ]
    toxic_ids = [602, *(doc_id for doc_id, label in labels if label)]
    removed_ids = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert removed_ids == list(map(Counter, (toxic_ids, [], [600, 8, 11, 12], [601])))
    assert all(
        FOOTER not in r.text and r.n_chars == len(r.text)
        for r in stage_outputs[1]
        if r.text
    )
    assert_conflicting_columns_preserved(stage_outputs[-1])
    assert Counter(row.doc_id for row in sequences if row.start == 0) == id_counts[-1]


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_handles_empty_or_null_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows)
    ).count() == len(rows)
