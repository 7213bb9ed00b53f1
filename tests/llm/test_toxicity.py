"""Tests for compression-based toxicity classification. All insults and texts are synthetic."""

import random
import zlib

import pytest

from shoptrail.llm import queries
from shoptrail.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from shoptrail.llm.words import casefolded_alphabet, split_words
from tests.llm.corpus import (
    index_by_id,
    create_documents_df,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import (
    add_file,
    assert_rows_equal,
    create_df,
    read_rows,
    collect_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grub", "snarfle", "blørk"]


def make_labelled_examples():
    """Return (doc_id, text, label) rows, including many duplicates of one toxic text."""
    rng = random.Random(0)
    rows = [(n, text_of(random_words(n, 80)), 0) for n in range(200)]
    rows += [
        (n, text_of(random_words(n, 80), rng.sample(INSULTS, 2)), 1)
        for n in range(200, 240)
    ]
    return rows + [(n, rows[-1][1], 1) for n in range(240, 280)]


def train_model(spark, rows, config=TrainingConfig()):
    labels_df = create_df(
        spark, [(doc_id, label) for doc_id, _, label in rows], LABELS_SCHEMA
    )
    return train_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]),
        with_conflicting_columns(labels_df),
        config,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "grub", 0),
        (300, None, 0),
        (301, "", 1),
        (302, "grub", None),
        make_labelled_examples()[0],
    ]
    return train_model(
        spark,
        make_labelled_examples() + edge_case_rows,
        TrainingConfig(documents_per_class=150),
    )


def test_detects_insults_at_any_position(spark, model):
    long_doc = random_words(999, 100_000)
    toxic_texts = [
        "GRUB! Blørk.",
        text_of(long_doc, INSULTS),
        text_of(long_doc[:127], INSULTS[:2], long_doc),
    ]
    clean_texts = [
        None,
        "",
        "grubby snarfles",
        text_of(long_doc),
        text_of(random_words(239, 80)),
    ]
    scores = index_by_id(
        score_toxicity(
            create_documents_df(spark, enumerate(toxic_texts + clean_texts)), model
        )
    )
    assert [scores[doc_id]["predicted"] for doc_id in range(8)] == [1] * 3 + [0] * 5
    assert all(0 <= row["score"] <= 1 for row in scores.values())


def test_detects_unseen_insult_variants_by_stem(spark):
    def make_variants(doc_id):
        return [f"snarf{doc_id}{suffix}" for suffix in "abc"]

    rows = [(n, text_of(random_words(n, 80)), 0) for n in range(100)]
    rows += [
        (n, text_of(random_words(n, 80), make_variants(n)), 1) for n in range(100, 112)
    ]
    unseen_rows = [
        (1, text_of(random_words(500, 80), make_variants(500))),
        (2, text_of(random_words(501, 80))),
    ]
    scores_df = score_toxicity(
        create_documents_df(spark, unseen_rows), train_model(spark, rows)
    )
    assert_rows_equal(scores_df.select("doc_id", "predicted"), [(1, 1), (2, 0)])


@pytest.mark.parametrize("own_words", [100, TrainingConfig().own_words])
def test_single_word_margin_is_bounded_regardless_of_dictionary_size(spark, own_words):
    def encode_words(words):
        return split_words([text_of(words)], casefolded_alphabet()).codes.tobytes()

    common_words = [f"w{n}" for n in range(1024)]
    toxic_words, clean_words = (
        [f"{prefix}{n}" for n in range(own_words)] for prefix in ("grub", "dear")
    )
    model = ToxicityModel(
        encode_words(toxic_words + common_words),
        encode_words(clean_words + common_words),
        128,
        5,
    )
    rng, texts = random.Random(0), []
    for known_count in list(range(127)) * 4:
        unknown_words = [f"{rng.random()}"[2:] for _ in range(127 - known_count)]
        words = rng.sample(common_words, known_count) + unknown_words
        texts.append(text_of([rng.choice(toxic_words)], rng.sample(words, len(words))))
    scores = collect_rows(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    )
    assert 0 < max(row["margin"] for row in scores) <= 16


def test_filter_preserves_clean_rows(spark, model):
    rows = [(None, "fine"), (1, None), (2, "fine"), (2, "fine")]
    filtered_df = drop_toxic(
        create_documents_df(spark, [*rows, (None, "grub snarfle")]), model
    )
    assert_rows_equal(filtered_df, create_documents_df(spark, rows))
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, "grub", 1)], [(1, "fine", 0)]], ids=str)
def test_predicts_non_toxic_when_training_class_is_missing(spark, rows):
    scores_df = score_toxicity(
        create_documents_df(spark, [(1, "grub")]), train_model(spark, rows)
    )
    assert_rows_equal(scores_df.select("score", "predicted"), [(0.0, 0)])


def test_held_out_labels_do_not_affect_training(spark, tmp_path):
    rows, models = make_labelled_examples(), []
    for flip in (0, 1):
        labels = [
            (n, label ^ flip * (zlib.crc32(b"%d" % n) % 5 == 0)) for n, _, label in rows
        ]
        add_file(tmp_path / str(flip), "labels", labels, LABELS_SCHEMA)
        docs_df = create_documents_df(spark, [row[:2] for row in rows])
        models.append(queries.build_toxicity_model(docs_df, str(tmp_path / str(flip))))
    assert models[0] == models[1]


def test_precision_and_recall_on_held_out_documents(spark, large_data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_data_dir, "labels")
    }
    scores = collect_rows(queries.toxicity_scores(spark, large_data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scores
    )
    eval_rows = [row for row in scores if row["held_out"] and row["doc_id"] in labels]
    flagged_labels = [labels[row["doc_id"]] for row in eval_rows if row["predicted"]]
    assert sum(flagged_labels) >= 0.95 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.8 * sum(labels[row["doc_id"]] for row in eval_rows)
