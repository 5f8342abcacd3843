"""Tests that each pipeline stage affects its target documents and leaves the rest unchanged."""

import pyarrow as pa

import corpus_pipeline
from kerf.llm.frames import store
from kerf.llm.queries import read_table
from tests.llm.corpus import random_text, write_table
from tests.support import tuples


def write_corpus(folder, rows: list[tuple[int | None, str | None]]) -> str:
    texts = pa.array([text for _, text in rows], pa.string())
    write_table(
        folder,
        "labels",
        doc_id=pa.array([], pa.int64()),
        toxic=pa.array([], pa.int32()),
    )
    return write_table(
        folder,
        "documents",
        doc_id=pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        text=texts,
        lang=pa.array([("en", None)[n % 2] for n in range(len(rows))], pa.string()),
        source=pa.array(
            [("web", "web", None)[n % 3] for n in range(len(rows))], pa.string()
        ),
        n_chars=pa.array([text and len(text) or None for _, text in rows], pa.int64()),
        selected=pa.array([False] * len(rows), pa.bool_()),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        *((i, random_text(i, 120)) for i in range(60)),
        (60, random_text(60, 200) * 100),
        (61, None),
        (62, ""),
    ]
    dup_row = (63, random_text(63, 50))
    null_id_row = (None, random_text(64, 50))
    # The insult is synthetic test data for the toxicity filter.
    dirty_rows = [
        (70, "Go away, you id1ot."),
        (71, random_text(0, 120)),
        (72, f"own line\n{random_text(1, 120)}!"),
        (73, random_text(2, 124)),
    ]
    folder = write_corpus(
        tmp_path, [*clean_rows, dup_row, dup_row, *dirty_rows, null_id_row]
    )
    docs_df = read_table(spark, folder, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == read_table(spark, folder, "documents").columns
        docs_df = outputs[name] = store(stage(spark, docs_df, folder))

    assert tuples(outputs["toxicity"], "doc_id", "text") == [
        *clean_rows,
        dup_row,
        dup_row,
        *dirty_rows[1:],
        null_id_row,
    ]
    assert tuples(outputs["line_dedup"], "doc_id", "text") == [
        *clean_rows,
        dup_row,
        dup_row,
        (72, "own line"),
        dirty_rows[3],
        null_id_row,
    ]
    assert tuples(outputs["line_dedup"].filter("doc_id = 72"), "n_chars") == [(8,)]
    assert tuples(outputs["near_dedup"], "doc_id", "text") == [
        *clean_rows,
        dup_row,
        (72, "own line"),
        null_id_row,
    ]
    sampled_ids = tuples(outputs["mixing"], "doc_id")
    assert 30 < len(sampled_ids) < outputs["near_dedup"].count()
    assert set(tuples(outputs["mixing"], "selected", "probability", "score")) == {
        (False, "mine", "mine")
    }
    assert tuples(outputs["packing"].filter("start = 0"), "doc_id") == sampled_ids


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
