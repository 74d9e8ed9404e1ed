import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.support import (
    generate_corrupted_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def run_pipeline_on_rows(spark, base_dir, rows, high_quality_ids):
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "score", "kept", "shard", "ids"
    )
    docs.coalesce(2).write.parquet(f"{base_dir}/documents.parquet")
    create_df(
        spark, [(n, 1) for n in high_quality_ids], "doc_id bigint, quality int"
    ).write.parquet(f"{base_dir}/labels.parquet")
    result = corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    tables = {
        name: pq.read_table(f"{base_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        table.column_names == docs.columns for table in list(tables.values())[:-1]
    )
    return result, {name: table["doc_id"].to_pylist() for name, table in tables.items()}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(4)
    texts = [generate_prose(rng, rng.randint(8, 30)) for _ in range(200)]
    texts += [
        texts[0],
        texts[1] + " One more sentence.",
        *(generate_corrupted_text(rng) for _ in range(60)),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    edge_case_rows = [
        (300, None, None, "a"),
        (301, "", None, "a"),
        (302, generate_prose(rng, 3_000), None, "a"),
    ]
    edge_case_rows += [(None, texts[3], None, "a"), rows[2]]
    result, ids = run_pipeline_on_rows(
        spark, tmp_path, rows + edge_case_rows, range(200)
    )

    assert set(ids["quality"]) - {300, 301, 302, None} == set(range(202))
    assert sorted(ids["exact_dedup"]) == sorted(set(ids["quality"]) - {0, 300, None})
    assert sorted(ids["near_dedup"]) == sorted(set(ids["exact_dedup"]) - {201})
    assert set(ids["mix"]) < set(ids["near_dedup"]) and len(ids["mix"]) > len(
        set(ids["mix"])
    )
    assert sorted(ids["encode"]) == sorted(ids["mix"])
    assert result.filter("lossless AND n_tokens > 2").count() == len(ids["mix"])


def test_all_stages_handle_empty_input(spark, tmp_path):
    result, ids = run_pipeline_on_rows(spark, tmp_path, [], [])
    assert result.count() == 0 and not any(ids.values())


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("id > 0")

    def fail_once_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "id > 1"
            if calls.count("second") > 1
            else "if(id = 2, raise_error('stopped'), true)"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", fail_once_stage)]
    )
    for table in ("documents", "labels"):
        spark.range(4, numPartitions=1).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["first"]
    assert [
        row.id
        for row in corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    ] == [2, 3]
    assert calls == ["first", "second", "second"]

    spark.range(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
