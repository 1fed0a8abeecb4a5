"""Test that the pipeline removes exactly the bad records injected into a synthetic corpus."""

import corpus_pipeline
from kerbside.llm.documents import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    prose,
    table,
    tokenize_texts,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items) -> str:
    document_rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
    ]
    document_schema = (
        "doc_id long, text string, lang string, source string, n_chars long"
    )
    tables = {
        "documents": (document_rows, document_schema),
        "labels": (labels, "doc_id long, toxic int"),
        "benchmark": (enumerate(benchmark_items), "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        table(spark, table_rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, rng, tmp_path, monkeypatch):
    vocabulary = generate_random_words(rng, 500)
    benchmark_item = prose(rng, 30)
    texts = {n: prose(rng, 120, vocabulary) for n in range(200)}
    toxic_ids = set(range(100, 140))
    texts |= {n: f"{texts[n]} zorblat quibnok zorblat" for n in toxic_ids}
    texts |= {
        200: texts[1],
        201: f"{texts[2]}\nA line of its own.",
        202: texts[3].replace(" ", "\n", 60),
        203: f"{prose(rng, 50)} {benchmark_item}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300))
    labels = [(n, int(n in toxic_ids)) for n in range(130)]
    corpus_dir = write_tables(spark, tmp_path, texts.items(), labels, [benchmark_item])

    inputs_by_stage = {}

    def spy_on_stage(name, stage):
        def record_and_run(session, docs_df, data_dir):
            assert (
                docs_df.dtypes
                == read_corpus_table(spark, corpus_dir, "documents").dtypes
            )
            inputs_by_stage[name] = {row.doc_id: row for row in docs_df.collect()}
            return stage(session, docs_df, data_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    stage_inputs = list(inputs_by_stage.values())
    assert [a.keys() - b.keys() for a, b in zip(stage_inputs, stage_inputs[1:])] == [
        toxic_ids,
        {200},
        {202},
        {203},
    ]
    packing_input = inputs_by_stage["packing"]
    assert (packing_input[201].text, packing_input[201].n_chars) == (
        "A line of its own.",
        18,
    )
    token_ids = tokenize_texts(
        "word_bpe_49k.json", (row.text for row in packing_input.values()), 0
    )
    assert {row.doc_id: row.length for row in pieces} == dict(
        zip(packing_input, map(len, token_ids))
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
