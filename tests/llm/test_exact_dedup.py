from __future__ import annotations

import re
from collections import Counter

import pytest

from clickwake.llm import exact_dedup
from clickwake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from clickwake.llm.queries import EXACT_COPIES_SQL, exact_copies
from clickwake.plans import matching
from tests.llm.support import assert_equals_sql, create_documents_df
from tests.support import to_multiset, get_executed_plan

LONG_TEXT = "word " * 200_000
TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "a b",
    "a \x0b\x0cb",
    "a\nb",
    "A b",
    "a b ",
    "a\xa0b",
    "é",
    "e\u0301",
]
TEXTS += [
    "alone in length",
    LONG_TEXT + "x",
    LONG_TEXT + "y",
    LONG_TEXT.replace(" ", "\n ") + "x",
    *["hot"] * 40,
]
ROWS = [(-7 * index, text) for index, text in enumerate(TEXTS)]
ROWS += [
    (None, "hot"),
    (None, "no id"),
    (None, "no ID"),
    (5, "twice"),
    (5, "twice"),
    (5, "hot"),
]


def brute_force_dedup(rows) -> Counter:
    normalized_rows = [
        (doc_id, re.sub(r"[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    results = Counter()
    for doc_id, text in normalized_rows:
        group_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        keep_id = min(set(group_ids) - {None}, default=None)
        results[doc_id, keep_id, len(group_ids), doc_id == keep_id] += 1
    return results


@pytest.mark.parametrize("bitmap_words", [1, matching.BITMAP_WORDS])
def test_duplicate_groups_match_brute_force_regardless_of_bitmap_size(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(matching, "BITMAP_WORDS", bitmap_words)
    assert to_multiset(
        find_exact_duplicates(create_documents_df(spark, ROWS))
    ) == brute_force_dedup(ROWS)


def test_keeps_one_row_per_group_and_preserves_columns(spark, either_plan):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df
    ) <= to_multiset(docs_df)
    kept_ids = Counter(
        (doc_id,)
        for doc_id, *_, is_kept in brute_force_dedup(ROWS).elements()
        if is_kept
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == kept_ids - Counter([(5,)])


def test_hashes_only_texts_with_matching_length_and_prefix(spark, monkeypatch):
    captured_dfs = {}
    original_materialized = exact_dedup.materialized
    monkeypatch.setattr(
        exact_dedup,
        "materialized",
        lambda df, name: captured_dfs.setdefault(name, original_materialized(df, name)),
    )
    find_exact_duplicates(
        create_documents_df(
            spark,
            enumerate(
                ["own length", "same 1", "same 2", LONG_TEXT + "x", LONG_TEXT + "y"]
            ),
        )
    )
    assert set(
        to_multiset(captured_dfs["digests"].where("digest IS NOT NULL").select("id"))
    ) == {(3,), (4,)}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(create_documents_df(spark, [])).count()
        == drop_exact_duplicates(create_documents_df(spark, [])).count()
        == 0
    )


def test_sample_matches_reference_sql_without_python_udfs(
    spark, sample_dir, written_plans
):
    result_df = exact_copies(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        "".join([*written_plans, get_executed_plan(result_df)]),
    )
    assert_equals_sql(result_df, sample_dir, "documents", EXACT_COPIES_SQL)
