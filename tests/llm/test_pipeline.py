"""Test the pipeline end to end on a synthetic corpus with one injected case for each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cutline.execution import create_small_df
from tests.llm.corpora import INVALID_ID_ROWS, texts_by_id, documents, random_text


def write_inputs(spark, folder, rows, high_quality_ids, items):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = create_small_df(
        spark, [(doc_id, 1) for doc_id in high_quality_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    create_small_df(spark, enumerate(items), "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs_df.columns


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    clean = [random_text(seed, 400) for seed in range(40)]
    leaked_text = random_text(99, 12)
    injected = [
        clean[0].upper().replace(" ", "!! "),
        clean[1],
        clean[2] + " more",
        f"{random_text(50, 400)} {leaked_text}",
    ]
    rows = [
        *enumerate([*clean, *injected, random_text(51, 30_000), None, ""]),
        (5, clean[5]),
        (None, random_text(52, 400)),
    ]
    columns = write_inputs(
        spark, tmp_path, rows, [*range(40), 43, 44, None], [leaked_text, None]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = set(range(47))
    removed_by_stage = {
        "quality": {40, 45, 46},
        "exact_dedup": {1},
        "near_dedup": {42},
        "decontamination": {43},
    }
    for stage, removed_ids in removed_by_stage.items():
        output = pq.read_table(tmp_path / "out" / stage)
        remaining_ids = remaining_ids - removed_ids
        assert output.column_names == columns and sorted(
            output["doc_id"].to_pylist()
        ) == sorted(remaining_ids)
    assert {row.doc_id for row in result_df.collect()} == remaining_ids


@pytest.mark.parametrize(
    ("stage", "gone"),
    [("exact_dedup", {0, 2}), ("near_dedup", {1}), ("decontamination", {0, 1, 901})],
)
def test_standalone_stage_handles_unfiltered_input(spark, tmp_path, stage, gone):
    rows = [
        *enumerate([random_text(1, 50), random_text(1, 50), None, ""]),
        *INVALID_ID_ROWS,
    ]
    columns = write_inputs(
        spark, tmp_path, rows, [], [random_text(1, 12), "last word", "stray"]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, rows), str(tmp_path)
    )
    assert result_df.columns == columns
    assert sorted((row.doc_id, row.text or "") for row in result_df.collect()) == [
        row for row in texts_by_id(rows).items() if row[0] not in gone
    ]


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
