import pytest

import corpus_pipeline
from millpond.llm.__main__ import main
from millpond.llm.queries import SCHEMAS
from millpond.sources.tables import table_path
from tests.llm.corpus import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

# Made-up words that stand in for toxic language.
TOXIC_TEXT = "grobnik snarfle grobnik"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a corpus directory and its texts by doc_id. IDs below 100 are clean; the rest each have a defect."""
    text_gen = RandomTextGenerator(1)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {n: "\n".join(text_gen.text(30) for _ in range(4)) for n in range(60)} | {
        60: text_gen.text(3000)
    }
    question = text_gen.text(40)
    texts |= {n: f"{text_gen.text(90)} {TOXIC_TEXT}" for n in range(100, 120)}
    texts |= {
        200: f"{text_gen.text(50)}\n{texts[1]}",
        300: text_gen.edited(texts[60], 1),
    }
    texts[400] = f"{text_gen.text(99)} {question}"
    tables = {
        "documents": [(n, text, "en", "test", len(text)) for n, text in texts.items()],
        "labels": [(n, 1, int(n >= 100)) for n in (*range(40), *range(100, 115))],
        "benchmark": [(1, question)],
    }
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(table_path(corpus_dir, name))
    return corpus_dir, texts


def test_each_stage_removes_only_its_target_defect(spark, planted):
    corpus_dir, texts = planted
    edge_cases = [(500, None), (501, ""), (None, "no id"), (2, texts[2])]
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in [*texts.items(), *edge_cases]
    ]
    docs_df, affected_ids = (
        with_conflicting_columns(table(spark, rows, SCHEMAS["documents"])),
        {},
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs_df, corpus_dir).toArrow())
        assert output_df.dtypes == docs_df.dtypes
        affected_ids[name], docs_df = (
            sorted(row.doc_id for row in docs_df.exceptAll(output_df).collect()),
            output_df,
        )
    assert affected_ids == {
        "toxicity": list(range(100, 120)),
        "line_dedup": [200],
        "simhash_near_dedup": [2, 300, 501],
        "decontamination": [400],
    }
    assert_conflicting_columns_preserved(docs_df.collect())
    first_line = texts[200].split("\n")[0]
    assert docs_df.filter("doc_id = 200").select("text", "n_chars").collect() == [
        (first_line, len(first_line))
    ]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {*range(61), 200, 500, None}


def test_pipeline_packs_remaining_documents_and_skips_completed_stages(
    spark, planted, work_dir, monkeypatch
):
    corpus_pipeline.run(spark, planted[0], work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    chunks = corpus_pipeline.run(spark, planted[0], work_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {*range(61), 200}
    assert all(
        len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 4096
        for chunk in chunks
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, planted, name, stage):
    assert (
        stage(spark, table(spark, [], SCHEMAS["documents"]), planted[0]).collect() == []
    )


def test_cli_runs_single_operator(spark, planted, work_dir):
    main(["quality_scores", "--data", planted[0], "--output", work_dir])
    assert spark.read.parquet(work_dir).count() == len(planted[1])
