"""End-to-end tests for the corpus pipeline, using synthetic documents with injected defects."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.storage.scratch import new_folder, scratch_scope
from tests.llm.corpus import edit_words, random_words, text_of
from tests.support import add_file, collect_rows

SCHEMA = "doc_id long, text string, lang string, kept string, score long"
BENCHMARK_ITEM = random_words(1000, 30)


@pytest.fixture
def scratch(spark):
    with scratch_scope(spark):
        yield Path(new_folder(spark, "any")).parent


def add_tables(data_dir, docs, labels):
    add_file(data_dir, "documents", docs, SCHEMA)
    add_file(data_dir, "labels", labels, "doc_id long, toxic int")
    add_file(
        data_dir,
        "benchmark",
        [(0, text_of(BENCHMARK_ITEM))],
        "item_id long, text string",
    )


def test_each_stage_drops_expected_documents(spark, tmp_path, scratch):
    texts = {doc_id: text_of(random_words(doc_id, 120)) for doc_id in range(100)}
    texts |= {100: None, 101: text_of(random_words(101, 60_000)), None: "no id"}
    bad_docs_by_stage = {
        "toxicity": {
            n: text_of(random_words(n, 120), ["grub", "snarfle"])
            for n in range(200, 220)
        },
        "exact_dedup": {300: texts[1], 301: texts[1].replace(" ", "\n"), 302: ""},
        "near_dedup": {
            400: text_of(edit_words(random_words(2, 120), {60})),
            401: texts[3].upper(),
        },
        "decontamination": {
            500: text_of(random_words(500, 50), edit_words(BENCHMARK_ITEM, {10, 20}))
        },
    }
    for bad_docs in bad_docs_by_stage.values():
        texts |= bad_docs
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(200, 216)]
    add_tables(tmp_path, [*texts.items(), (4, texts[4])], labels)

    result = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    remaining_ids = set(texts)
    for stage, bad_docs in bad_docs_by_stage.items():
        (stage_dir,) = scratch.glob(f"{stage}-*")
        stage_output = pq.read_table(stage_dir)
        remaining_ids = remaining_ids - bad_docs.keys()
        assert stage_output.column_names == ["doc_id", "text", "lang", "kept", "score"]
        assert set(stage_output["doc_id"].to_pylist()) == remaining_ids
    assert len(result) == len(remaining_ids) and all(
        row["round_trips"] for row in result
    )
    assert len(list(scratch.iterdir())) == len(corpus_pipeline.STAGES)


def test_handles_empty_input(spark, tmp_path):
    add_tables(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
