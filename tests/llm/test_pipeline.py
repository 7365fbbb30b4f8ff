"""End-to-end tests of each pipeline stage on synthetic, edge-case and empty corpora."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from ledgersift.runtime import create_small_dataframe
from tests.compare import collect_rows
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.llm.test_toxicity import make_passage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, texts, labels, items) -> str:
    rows = [
        (doc_id, text, None, ["a", "b", None][len(text or "") % 3], None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_clashing_columns(
            create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_dataframe(
            spark, items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = [
        (doc_id, make_passage(90, 4 * (doc_id < 30), doc_id)) for doc_id in range(150)
    ]
    texts += [(200, texts[50][1]), (201, f"{texts[51][1]} more"), texts[52]]
    texts += [
        (300, f"{make_passage(50, 0, 300)} {generate_text(12, 7)}"),
        (400, make_passage(40_000, 0, 400)),
    ]
    texts += [(401, None), (402, ""), (None, "no id")]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 150)]
    data_dir = write_tables(spark, tmp_path, texts, labels, [(1, generate_text(20, 7))])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_columns = docs_df.columns
    id_counts = {"input": Counter(doc_id for doc_id, _ in texts)}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        )
        assert docs_df.columns == input_columns or name == "sharding"
    assert sorted(id_counts["input"] - id_counts["toxicity"]) == list(range(30))
    assert sorted(id_counts["toxicity"] - id_counts["near_duplicates"]) == [
        52,
        200,
        201,
    ]
    assert sorted(id_counts["near_duplicates"] - id_counts["decontamination"]) == [300]
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) == 3
    )
    assert id_counts["sharding"] == id_counts["mixing"]
    assert (
        docs_df.select("shard", "slot").distinct().count()
        == id_counts["mixing"].total()
    )


def test_empty_tables_produce_no_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert sharded_df.isEmpty() and sharded_df.columns[-2:] == ["shard", "slot"]
