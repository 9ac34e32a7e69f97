import random
from itertools import combinations, product

from jobscope.llm import decontamination
from jobscope.llm.decontamination import (
    SPACED_SEED_MASKS,
    MIN_MATCHES,
    WINDOW_WORDS,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    verify,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    prose,
    words,
)
from tests.support import make_df, rows


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        "item_id long, text string, seeds string",
        [(*item, "extra") for item in items],
    )


def has_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + WINDOW_WORDS]) >= min(MIN_MATCHES, len(item_words))
            for i in range(len(item_words))
        ):
            return len(item_words) >= SPACED_SEED_MASKS[0].count("1")
    return False


def test_seed_masks_tolerate_any_three_substitutions():
    seed_positions = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SPACED_SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHES):
        assert any(positions.isdisjoint(substituted) for positions in seed_positions)


def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, many_partitions, monkeypatch
):
    rng = random.Random(0)
    items = [words(rng, rng.randint(4, 30)) for _ in range(15)]
    texts = []
    for _ in range(120):
        substitution_rate = rng.random() * 0.45
        passage = [
            word if rng.random() > substitution_rate else "other"
            for word in rng.choice(items)
        ]
        texts.append(
            words(rng, rng.randrange(9))
            + passage[rng.randrange(2) :]
            + words(rng, rng.randrange(9))
        )
    pairs = product(range(len(texts)), range(len(items)))
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if has_overlap(texts[doc_id], items[item_id])
    ]
    assert 30 < len(expected) < 100
    input_dfs = make_documents_df(spark, map(" ".join, texts)), make_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )
    assert (
        sorted(set(rows(find_benchmark_overlaps(*input_dfs), "doc_id", "item_id")))
        == expected
    )
    monkeypatch.setattr(decontamination, "_FILTER_MAX_BYTES", 16)
    assert (
        sorted(set(rows(find_benchmark_overlaps(*input_dfs), "doc_id", "item_id")))
        == expected
    )


def test_locates_edited_passage_at_end_of_long_document(spark):
    rng = random.Random(1)
    item = words(rng, 39, "bb")
    passage = ", ".join(
        "changed" if i % 5 == 4 else word.title() for i, word in enumerate(item)
    )
    text = f"{prose(rng, 50_000, 'cc')} {passage}."
    (overlap,) = find_benchmark_overlaps(
        make_documents_df(spark, [text]),
        make_benchmark_df(spark, [(7, " ".join(item))]),
    ).collect()
    assert (
        overlap.item_id,
        text[overlap.start : overlap.end],
        overlap.words,
        overlap.matches,
    ) == (7, passage, 39, 32)


def test_reports_each_occurrence_as_separate_overlap():
    item = prose(random.Random(2), 12)
    assert [
        overlap[2:] for overlap in verify(f"{item} {'filler ' * 20}{item}", item)
    ] == [(12, 12), (12, 12)]


def test_duplicates_are_verified_once_and_all_reported(spark, monkeypatch):
    item = prose(random.Random(4), 20)
    pair_counts = []
    original_verified = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda pairs_df: pair_counts.append(pairs_df.count())
        or original_verified(pairs_df),
    )
    documents_df = make_documents_df(spark, [*300 * [item], f"see {item}"])
    benchmark_df = make_benchmark_df(spark, enumerate(5 * [item]))
    assert rows(
        find_benchmark_overlaps(documents_df, benchmark_df), "doc_id", "item_id"
    ) == list(product(range(301), range(5)))
    assert pair_counts == [2]


def test_handles_edge_case_rows(spark):
    item = prose(random.Random(3), 20)
    benchmark_df = make_benchmark_df(
        spark, [(9, item), (8, item), (8, item), (1, None), (2, ""), (3, "kalo mina")]
    )
    documents_df = make_edge_case_documents_df(spark).union(
        make_documents_df(spark, [item, item], [20, 20])
    )
    flagged_rows = rows(flag_contaminated(documents_df, benchmark_df))
    assert [row[1:] for row in flagged_rows] == 8 * [(False, 0, None, 0)] + 2 * [
        (True, 2, 8, 20)
    ]
    assert rows(drop_contaminated(documents_df, benchmark_df)) == rows(
        make_edge_case_documents_df(spark)
    )


def test_handles_empty_input(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d e f g")])
    ).isEmpty()
    assert rows(
        flag_contaminated(
            make_documents_df(spark, ["a b c d e f g"]), make_benchmark_df(spark, [])
        )
    ) == [(0, False, 0, None, 0)]
