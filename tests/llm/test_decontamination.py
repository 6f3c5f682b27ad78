"""Tests for detecting copied and re-parameterised benchmark items, using synthetic data."""

from __future__ import annotations

import re
from random import Random

import pytest

from quartercast.llm import decontamination, queries
from quartercast.llm.frames import read_table, create_arrow_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and {3} walks {4} {5} to work. If {6} walks back and forth"
    " {7} times, how many more {8} does {9} cover than {10}?"
)
ORIGINAL_VALUES = "Tom 3 miles Ann 5 miles Tom 4 miles Tom Ann".split()
SUBSTITUTED_VALUES = (
    "Jo Lee|12.5|km|Raj|twenty-one|km|Jo Lee|1,000|km|Jo Lee|Raj".split("|")
)
INCONSISTENT_VALUES = "Al 3 kg Bo 5 hours Cy 4 dollars Bo Al".split()
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format(*ORIGINAL_VALUES)),
    (2, generate_text(2, 40)),
    (2, generate_text(2, 40)),
    (3, "Which planet has the most moons?"),
    (4, "17 4 99 23 8 61 5 42 7 70"),
    (5, "the end"),
    (6, None),
    (None, generate_text(7, 20)),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_arrow_dataframe(spark, items, "item_id long, text string")
    )


def make_contaminated_document(doc_id, passage):
    return doc_id, f"{generate_text(doc_id)} {passage} {generate_text(-doc_id - 50)}"


@pytest.mark.usefixtures("no_broadcast")
def test_find_leaks_detects_exact_partial_and_reparameterised_matches(spark):
    words = generate_text(2, 40).split()
    passages = {
        10: (BENCHMARK_ITEMS[0][1], (1, 1.0, False)),
        11: (QUESTION_TEMPLATE.format(*SUBSTITUTED_VALUES), (1, 1.0, True)),
        12: (QUESTION_TEMPLATE.format(*INCONSISTENT_VALUES), None),
        13: (BENCHMARK_ITEMS[0][1].upper().replace(" ", "\n  "), (1, 1.0, False)),
        14: (" ".join(words[5:21]), (2, 0.4, False)),
        15: (" ".join(words[5:15]), None),
        16: (" ".join([*words[:20], "inserted", *words[20:]]), (2, 1.0, False)),
        17: ("“which planet has the most moons”", (3, 1.0, False)),
        18: (BENCHMARK_ITEMS[4][1], (4, 1.0, False)),
        19: ("1, 2, 3, 4, 5, 6, 7, 8, 9, 10 the end", None),
        20: (generate_text(7, 20), (None, 1.0, False)),
        21: (f"Question {BENCHMARK_ITEMS[0][1][:-1]} Answer", (1, 1.0, False)),
    }
    docs_df = make_documents_df(
        spark,
        [
            make_contaminated_document(doc_id, text)
            for doc_id, (text, _) in passages.items()
        ],
    )
    actual = decontamination.find_leaks(docs_df, make_benchmark_df(spark)).collect()
    expected = [(doc_id, *leak) for doc_id, (_, leak) in passages.items() if leak]
    assert sorted((row.doc_id, *row[2:]) for row in actual) == expected


def test_handles_short_items_and_scripts_without_spaces(spark):
    chinese_template = "小明有{}个苹果，他又买了{}个，现在他一共有多少个𠮷苹果？"
    texts = [
        chinese_template.format(5, 3),
        "Define photosynthetic carbon fixation.",
        "Yes indeed",
    ]
    texts += ["ดาวอังคาร", "What is the capital of France?"]
    benchmark_df = make_benchmark_df(spark, list(enumerate(texts)))
    cases = {
        f"今天的题目是{texts[0]}请回答": (True, 0, False, 0),
        chinese_template.format(12, 40).replace("，", "、"): (True, 0, True, 0),
        "define PHOTOSYNTHETIC carbon fixation": (True, 1, False, 0),
        "yes, indeed! " * 500: (False, None, False, 1),
        f"ใช่{texts[3]}ครับ yes indeed": (True, 3, False, 1),
        "what is the capital of Deutsche Bank": (False, None, False, 0),
        "what is the capital of france": (True, 4, False, 0),
        "小明有很多苹果": (False, None, False, 0),
    }
    docs_df = make_documents_df(
        spark, [make_contaminated_document(*case) for case in enumerate(cases)]
    )
    actual = sorted(decontamination.flag_contaminated(docs_df, benchmark_df).collect())
    assert [(row.contaminated, row.item_id, *row[-2:]) for row in actual] == list(
        cases.values()
    )
    clean_rows = decontamination.drop_contaminated(docs_df, benchmark_df).collect()
    assert sorted(row.doc_id for row in clean_rows) == [3, 5, 7]


def test_find_leaks_matches_reference_template_matcher_on_random_values(spark):
    rng = Random(6)
    pools = {
        "name": ["Ada", "Bo", "Cy", "Di", "Ed"],
        "number": ["7", "8.5", "1,200", "3/4"],
    }
    pools["unit"] = ["kg", "miles", "hours", "cups"]
    slots = [(slot_type, index) for slot_type in pools for index in (0, 1)] * 2

    def fill_template(seed, is_consistent=True):
        """Fill both occurrences of each slot with one value, or distinct values if inconsistent."""
        values = {slot_type: rng.sample(pool, 4) for slot_type, pool in pools.items()}
        offsets = [0] * 6 + [0 if is_consistent else 2] * 6
        slot_values = (
            values[slot_type][index + offset]
            for (slot_type, index), offset in zip(slots, offsets)
        )
        return " ".join(
            f"x{generate_text(20 * seed + n, 1)} xx {value}"
            for n, value in enumerate(slot_values)
        )

    def matches_template(text, item):
        words = item.split()
        words[2::3] = [r"(\S+)"] * 6 + [rf"\{group}" for group in range(1, 7)]
        return bool(re.search(" ".join(words) + " ", text))

    def count_overlapping_words(text, item):
        words = item.split()
        ngram_starts = [
            start
            for start in range(len(words) - 7)
            if " ".join(words[start : start + 8]) + " " in text
        ]
        return len({start + offset for start in ngram_starts for offset in range(8)})

    items = [(seed, fill_template(seed)) for seed in range(8)]
    passages = [fill_template(n % 10, n % 3 > 0) for n in range(60)] + [
        text for _, text in items
    ]
    rows = [make_contaminated_document(*passage) for passage in enumerate(passages)]
    expected = [
        (doc_id, item_id, matches_template(text, item) and item not in text)
        for doc_id, text in rows
        for item_id, item in items
        if matches_template(text, item) or count_overlapping_words(text, item) >= 13
    ]
    actual = decontamination.find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert (
        sorted((row.doc_id, row.item_id, row.reparameterised) for row in actual)
        == expected
    )
    assert 40 <= len(expected) < 48


def test_treats_ordinals_fractions_and_times_as_numbers(spark):
    template = "At {} the {} runner drinks {} cups and passes the {} runner. Who wins by {} then?"
    benchmark_df = make_benchmark_df(
        spark, [(1, template.format(9, "2nd", 3, "1st", 11))]
    )
    docs_df = make_documents_df(
        spark,
        [
            make_contaminated_document(
                1, template.format("8:45", "14th", "3/4", "3RD", "10:30")
            )
        ],
    )
    assert decontamination.flag_contaminated(docs_df, benchmark_df).collect() == [
        (1, True, 1, 1, 1.0, True, 0)
    ]


def test_template_shared_by_documents_and_items_is_aligned_once(spark, monkeypatch):
    def make_question(number):
        return QUESTION_TEMPLATE.format("Tom", number, *ORIGINAL_VALUES[2:])

    def leaks_spy(excerpts_df, *args, original_leaks=decontamination._leaks):
        excerpt_counts.append(excerpts_df.select("excerpt").distinct().count())
        return original_leaks(excerpts_df, *args)

    excerpt_counts = []
    monkeypatch.setattr(decontamination, "_leaks", leaks_spy)
    benchmark_df = make_benchmark_df(
        spark, [(item_id, make_question(item_id)) for item_id in range(100, 130)]
    )
    rows = [
        (n, f"Al Bo {generate_text(n, n % 9)} {make_question(n)}")
        for n in [120, *range(200, 400)]
    ]
    actual = decontamination.flag_contaminated(
        make_documents_df(spark, rows), benchmark_df
    ).collect()
    reparameterised_rows = [
        (doc_id, True, 30, 100, 1.0, True, 0) for doc_id in range(200, 400)
    ]
    assert sorted(actual) == [
        (120, True, 30, 120, 1.0, False, 0),
        *reparameterised_rows,
    ] and excerpt_counts == [2]


def test_edge_case_rows_are_flagged_independently(spark):
    contaminated_rows = [
        (904, f"{EDGE_CASE_ROWS[3][1]} {BENCHMARK_ITEMS[1][1]}"),
        (None, BENCHMARK_ITEMS[1][1]),
        (None, BENCHMARK_ITEMS[1][1]),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    actual = decontamination.flag_contaminated(
        docs_df, make_benchmark_df(spark)
    ).collect()
    assert (
        len(actual) == len(EDGE_CASE_ROWS) + 3
        and sum(row.n_items for row in actual) == 3
    )
    clean_df = decontamination.drop_contaminated(docs_df, make_benchmark_df(spark))
    assert sorted(clean_df.collect(), key=str) == sorted(
        make_documents_df(spark, EDGE_CASE_ROWS).collect(), key=str
    )


def test_handles_empty_inputs(spark):
    assert (
        decontamination.flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    result_df = decontamination.flag_contaminated(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, False, 0, None, 0.0, False, 0)]


def test_query_matches_substring_search_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    items = [row.text for row in read_table(spark, source_dir, "benchmark").collect()]
    docs = read_table(spark, source_dir, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    actual = (
        queries.benchmark_contamination(spark, source_dir)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in actual} == expected_ids
    assert not any(row.reparameterised for row in actual)
