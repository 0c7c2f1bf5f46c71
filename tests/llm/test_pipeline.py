import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from platewise.llm.corpus import stage
from platewise.llm.queries import TOKEN_FOLDER_CONF
from platewise.llm.token_files import read_tokens
from tests.comparing import to_sorted_rows
from tests.llm.texts import apply_random_edits, make_edge_case_rows, generate_text

ITEM_TEXT = generate_text("item", 40)


@pytest.fixture
def folder(tmp_path) -> str:
    labels = {
        "doc_id": [*range(200), *range(300, 320)],
        "quality": [1] * 200 + [0] * 20,
        "toxic": [0] * 220,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM_TEXT]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_returns_expected_documents_and_preserves_schema(
    spark, docs_of, folder
):
    clean = [
        (doc_id, generate_text(doc_id, 400), "web" if doc_id % 10 else "books")
        for doc_id in range(250)
    ]
    # Synthetic low-quality, duplicate and contaminated documents.
    low_quality = [
        (doc_id, generate_text(doc_id, 400).replace(" ", "$$$ "), "web")
        for doc_id in range(300, 340)
    ]
    duplicates = [
        (400 + doc_id, apply_random_edits(text, doc_id, doc_id % 3), "web")
        for doc_id, text, _ in clean[:20]
    ]
    contaminated = [
        (doc_id, f"{generate_text(doc_id, 99)} {ITEM_TEXT}", "web")
        for doc_id in range(500, 505)
    ]
    docs, stage_ids = (
        docs_of(
            clean + low_quality + duplicates + contaminated + make_edge_case_rows()
        ),
        {},
    )
    expected_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stage(transform(spark, docs, folder))
        stage_ids[name] = [doc_id for (doc_id,) in to_sorted_rows(docs, "doc_id")]

    tracked_ids = {
        name: [doc_id for doc_id in ids if doc_id in range(1000)]
        for name, ids in stage_ids.items()
    }
    assert tracked_ids["quality"] == [*range(250), *range(400, 420), *range(500, 505)]
    assert tracked_ids["near_duplicates"] == [*range(250), *range(500, 505)]
    assert tracked_ids["decontamination"] == [*range(250)]
    assert all(tracked_ids["mixing"].count(doc_id) > 1 for doc_id in range(0, 250, 10))
    assert len(set(tracked_ids["mixing"])) < 250
    assert stage_ids["token_files"] == stage_ids["mixing"]
    assert (
        stage_ids["decontamination"].count(9050) == 2
        and 9009 in stage_ids["decontamination"]
        and 9000 not in stage_ids["quality"]
    )


def test_empty_input_writes_empty_token_files_to_configured_folder(
    spark, docs_of, folder, settings
):
    settings({TOKEN_FOLDER_CONF: f"{folder}/tokens"})
    docs_of([]).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
    assert read_tokens(spark, f"{folder}/tokens").isEmpty()
