"""Tests for benchmark contamination detection. The items and their edited copies are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    flag_contamination,
    find_leaked_passages,
)
from tests.llm.corpus import (
    index_by_id,
    create_documents_df,
    edit_words,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, read_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


def test_flags_edited_copies_without_false_positives(spark):
    item = random_words(1, 32)
    popular_item = random_words(2, 32)
    long_item = random_words(3, 200)
    template = random_words(4, 6)
    filler = random_words(5, 60)
    contaminated_texts = {
        "verbatim": text_of(filler, item, filler),
        "other case and punctuation": ",\n".join(item).upper(),
        "every fourth word changed": text_of(filler, edit_words(item, range(3, 32, 4))),
        "words added and left out": text_of(
            item[:9], ["so", "then"], item[9:20], item[23:]
        ),
        "halves swapped": text_of(item[16:], item[:16]),
        "a passage of a long item": text_of(filler, long_item[90:105]),
        "at the end of a long text": text_of(random_words(6, 200_000), item),
        **{f"copy {n}": text_of(edit_words(popular_item, {5, 17})) for n in range(100)},
    }
    clean_texts = {
        "a few words": text_of(filler, item[:6]),
        "the same words in another order": text_of(sorted(item)),
        "scattered phrases": text_of(
            item[:4], filler, item[10:14], filler, item[20:24]
        ),
        "the template alone": text_of(template, filler),
        "an item too short to tell": "Yes it is",
        "empty": "",
        "null": None,
    }
    items = [
        (0, text_of(item)),
        (0, text_of(item)),
        (1, text_of(popular_item)),
        (2, None),
        (3, ""),
    ]
    items += [(None, text_of(long_item)), (4, "yes, it is")]
    items += [(10 + n, text_of(template, random_words(10 + n, 20))) for n in range(60)]
    texts = contaminated_texts | clean_texts
    docs_df = create_documents_df(
        spark,
        [*enumerate(texts.values()), (None, text_of(item)), (0, texts["verbatim"])],
    )
    result = flag_contamination(
        docs_df, with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    ).toArrow()

    results_by_id = index_by_id(result)
    assert result.num_rows == len(texts) + 2 and results_by_id[None]["contaminated"]
    assert {
        name
        for doc_id, name in enumerate(texts)
        if results_by_id[doc_id]["contaminated"]
    } == {*contaminated_texts}
    assert (
        results_by_id[0]["similarity"],
        results_by_id[0]["item_id"],
        results_by_id[0]["n_items"],
    ) == (1, 0, 1)
    assert texts["verbatim"][
        results_by_id[0]["start"] : results_by_id[0]["end"]
    ] == text_of(item)


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = random_words(1, 100)
    filler = random_words(2, 30)
    questions = [random_words(100 + n, 10) for n in range(300)]
    items = [
        question[: n % 11] + passage + question[n % 11 :]
        for n, question in enumerate(questions)
    ]
    # The last text shares no trigram with the first item's question, but its matching words still raise the score.
    texts = [
        filler + passage,
        passage[40:55],
        passage + edit_words(questions[0], {0, 3, 6, 9}),
    ]
    docs_df = create_documents_df(
        spark, enumerate(map(text_of, [*texts, passage[:8] + filler]))
    )
    benchmark_df = create_df(spark, list(enumerate(map(text_of, items))), ITEMS_SCHEMA)
    rows = collect_rows(find_leaked_passages(docs_df, benchmark_df))

    matches = {(row["doc_id"], row["item_id"]): row for row in rows}
    assert len(rows) == 900 and set(matches) == set(np.ndindex(3, 300))
    for doc_id, item_id in np.ndindex(3, 11):
        score = reference_alignment_score(items[item_id], texts[doc_id])
        assert matches[doc_id, item_id]["similarity"] == score / MATCH / 110
    assert matches[2, 0]["similarity"] > matches[2, 11]["similarity"]
    assert text_of(texts[0])[
        matches[0, 299]["start"] : matches[0, 299]["end"]
    ] == text_of(passage)


def test_detects_frequent_word_leaks_at_any_item_offset(spark):
    def sample_frequent_words(seed, count):
        return [f"f{n}" for n in np.random.default_rng(seed).integers(20, size=count)]

    long_item = sample_frequent_words(1, 80)
    short_item = sample_frequent_words(2, 8)
    repeated_word_item = ["f0"] * 15
    items = [
        long_item,
        short_item,
        random_words(3, 40) + sample_frequent_words(4, 40),
        repeated_word_item,
    ]
    leaks = [(0, long_item[start : start + 13]) for start in range(68)]
    leaks += [(1, edit_words(short_item, {position})) for position in range(8)]
    leaks += [(2, items[2][60:73]), (3, repeated_word_item)]
    texts = [words for _, words in leaks] + [
        sample_frequent_words(n, 30) for n in range(10, 310)
    ]
    docs_df = create_documents_df(spark, enumerate(map(text_of, texts)))
    benchmark_df = create_df(spark, list(enumerate(map(text_of, items))), ITEMS_SCHEMA)

    matches = {
        (row["doc_id"], row["item_id"])
        for row in collect_rows(find_leaked_passages(docs_df, benchmark_df))
    }
    assert len(matches) == len(leaks)
    assert matches == {(doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)}


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [" ".join(row["text"].split()) for row in read_rows(data_dir, "benchmark")]
    docs = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_rows(data_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    rows = collect_rows(queries.benchmark_contamination(spark, data_dir))
    flagged_ids = {row["doc_id"] for row in rows if row["contaminated"]}
    assert len(rows) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    text = text_of(random_words(1, 20))
    assert flag_contamination(
        create_documents_df(spark, []), create_df(spark, [(1, text)], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = flag_contamination(
        create_documents_df(spark, [(1, text)]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, [(1, False, 0, None, None, None, None)])
