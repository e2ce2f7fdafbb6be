"""Test spaced-seed matching against brute-force alignment, using deliberately mutated passages."""

import random
import re

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import create_df, collect_sorted_rows
from tidemark.llm import decontamination, queries
from tidemark.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)


def _create_benchmark_df(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string").coalesce(1)


def test_default_masks_tolerate_25_percent_mismatches_in_full_window():
    assert [MatchConfig().tolerance(length) for length in (7, 8, 12, 14, 16)] == [
        -1,
        1,
        2,
        3,
        4,
    ]
    assert MatchConfig(masks=("11111",)).tolerance(16) == 2


def _brute_force_alignments(doc: list[str], item: list[str], tolerance: int):
    window_size = min(16, len(item))
    word_at = dict(enumerate(doc))
    for shift in range(-len(item), len(doc)):
        equal_positions = {
            n for n, word in enumerate(item) if word_at.get(n + shift) == word
        }
        windows = [
            equal_positions & set(range(n, n + window_size))
            for n in range(len(item) - window_size + 1)
        ]
        if matched := set().union(
            *(hits for hits in windows if len(hits) >= window_size - tolerance)
        ):
            start = min(matched)
            yield start + shift, start, max(matched) - start + 1, len(matched), len(
                item
            )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    items = [generate_words(size, size, 30) for size in (5, 8, 12, 14, 16, 17, 40)]
    docs = []
    for seed in range(150):
        mutation_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = rng.choice(items)[rng.choice([0, 0, 3]) :]
        mutated = [
            "changed" if rng.random() < mutation_rate else word for word in passage
        ]
        docs.append(
            generate_words(900 + seed, seed % 4, 30)
            + mutated
            + generate_words(seed, seed % 3, 30)
        )
    tolerances = [MatchConfig().tolerance(min(16, len(item))) for item in items]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for overlap in _brute_force_alignments(doc, item, tolerances[item_id])
    ]
    benchmark_df = _create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    overlaps_df = find_overlaps(
        documents(spark, list(map(" ".join, docs))), benchmark_df
    )
    assert collect_sorted_rows(overlaps_df) == sorted(expected)
    assert 40 < len(expected) < 140


def test_report_and_filter_handle_edge_case_rows(spark):
    passage = generate_words(1, 20)
    contaminated_text = (
        " ".join(generate_words(2, 30_000)) + "\n" + ", ".join(passage).upper()
    )
    clean = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = documents(spark, [*clean, (7, contaminated_text), (7, contaminated_text)])
    items = [(5, " ".join(passage))] * 2 + [
        (4, " ".join(passage)),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    benchmark_df = _create_benchmark_df(spark, items)
    report = collect_sorted_rows(
        contamination_report(docs, find_overlaps(docs, benchmark_df))
    )
    assert report[-2:] == [(7, True, 2, 1.0, 4)] * 2
    assert [row[1:] for row in report[:-2]] == [(False, 0, 0.0, None)] * len(clean)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_rows(documents(spark, clean))


def test_filter_avoids_join_explosion_on_shared_header(spark, monkeypatch):
    header = generate_words(1, 20)
    leaks = [" ".join(header + generate_words(500 + n, 10)) for n in range(50)]
    docs = documents(spark, [*leaks, " ".join(generate_words(2, 40))])
    original_verify = decontamination._verify
    hit_counts = []

    def verify_spy(hits_df, config):
        hit_counts.append(hits_df.count())
        return original_verify(hits_df, config)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    items = [(n, " ".join(header + generate_words(100 + n, 10))) for n in range(200)]
    assert collect_sorted_rows(
        drop_contaminated(docs, _create_benchmark_df(spark, items)), "doc_id"
    ) == [(50,)]
    assert 0 < sum(hit_counts) <= len(leaks) * len(header) * len(MatchConfig().masks)


def test_filter_matches_item_when_all_intact_seeds_are_shared_with_earlier_item(spark):
    prefix = generate_words(1, 8)
    first = prefix + generate_words(2, 8)
    second = prefix + generate_words(3, 8)
    mutated = [
        "changed" if n in (8, 10, 12, 14) else word for n, word in enumerate(second)
    ]
    docs = documents(
        spark, [" ".join(mutated), " ".join(prefix + generate_words(4, 8))]
    )
    benchmark_df = _create_benchmark_df(
        spark, [(0, " ".join(first)), (1, " ".join(second))]
    )
    assert collect_sorted_rows(
        find_overlaps(docs, benchmark_df), "doc_id", "item_id"
    ) == [(0, 1)]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df), "doc_id") == [
        (1,)
    ]


def test_short_items_require_exact_match_and_generic_items_are_skipped(spark):
    # The questions and documents are synthetic.
    question = "Which enzyme phosphorylates cytosolic glucose?"
    long_word = "Donaudampfschifffahrtskapitän"
    seven_words = "name the seven oldest harbours of Zembla"
    generic_items = [(3, "it is so, is it not"), (4, "")]
    benchmark_df = _create_benchmark_df(
        spark, [*enumerate([question, long_word, seven_words]), *generic_items]
    )
    leaks = [
        f"Quiz: {question.upper()} Answer below.",
        long_word,
        f"Please {seven_words}",
    ]
    clean = [
        seven_words.replace("Zembla", "Oz"),
        "which enzyme phosphorylates",
        "cytosolic glucose",
    ]
    docs = documents(spark, [*leaks, *clean, generic_items[0][1]])
    expected = [(0, 0, 1, 0, 5, 5, 5), (1, 1, 0, 0, 1, 1, 1), (2, 2, 1, 0, 7, 7, 7)]
    assert collect_sorted_rows(find_overlaps(docs, benchmark_df)) == expected
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert (
        collect_sorted_rows(decontamination.find_short_items(benchmark_df))
        == generic_items
    )


def test_scripts_without_spaces_match_at_character_level(spark):
    # The questions and documents are synthetic.
    chinese = "小明有3个苹果，吃了一个以后还剩下几个？"
    japanese = "𠮷田さんは毎朝どの駅で電車に乗りますか"
    thai = "แมวตัวนี้กินปลาวันละกี่ตัว"
    benchmark_df = _create_benchmark_df(
        spark, list(enumerate([chinese, japanese, thai]))
    )
    mutated = chinese.replace("明", "红").replace("，", ",")
    docs = documents(
        spark,
        [
            f"请问{mutated}",
            f"問{japanese}と聞く",
            f"ถาม{thai}นะ",
            "小明今天没有去学校上课",
        ],
    )
    expected = [
        (0, 0, 2, 0, 18, 17, 18),
        (1, 1, 1, 0, 19, 19, 19),
        (2, 2, 3, 0, 18, 18, 18),
    ]
    assert collect_sorted_rows(find_overlaps(docs, benchmark_df)) == expected
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df), "doc_id") == [
        (3,)
    ]


def test_empty_input_has_no_overlaps(spark):
    text = " ".join(generate_words(1, 20))
    assert find_overlaps(
        documents(spark, []), _create_benchmark_df(spark, [(0, text)])
    ).isEmpty()
    assert find_overlaps(
        documents(spark, [text]), _create_benchmark_df(spark, [])
    ).isEmpty()


def test_flags_only_documents_sharing_long_ngrams_with_benchmark(
    spark, corpus_dir, corpus_texts
):
    def extract_ngrams(text: str, size: int) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[n:] for n in range(size))))

    def find_overlapping_ids(size: int) -> set[int]:
        items = collect_sorted_rows(
            spark.read.parquet(f"{corpus_dir}/benchmark.parquet"), "text"
        )
        benchmark_ngrams = set().union(
            *(extract_ngrams(text, size) for (text,) in items)
        )
        return {
            doc_id
            for doc_id, text in corpus_texts.items()
            if extract_ngrams(text, size) & benchmark_ngrams
        }

    report = collect_sorted_rows(
        queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
    )
    assert len(report) == len(corpus_texts)
    assert (
        set()
        < find_overlapping_ids(13)
        <= {doc_id for doc_id, flag in report if flag}
        <= find_overlapping_ids(5)
    )
