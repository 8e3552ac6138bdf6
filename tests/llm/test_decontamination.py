"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

from fleetwatt.llm import decontamination, queries
from fleetwatt.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.samples import documents, make_edge_case_documents, prose
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    count_max_input_rows,
)

STORY_TEMPLATE = (
    "{a} walks {x} {unit} to the market, where {a} meets {b}. Then {b} walks {y} {unit} further than {c} did."
    " How far did {d} and {e} walk in total?"
)
ORIGINAL_VALUES = {
    "a": "Tom",
    "b": "Ann",
    "c": "Tom",
    "d": "Tom",
    "e": "Ann",
    "x": "3",
    "y": "12",
    "unit": "km",
}
SUBSTITUTED_VALUES = {
    "a": "Zoë",
    "b": "Bob",
    "c": "Zoë",
    "d": "Zoë",
    "e": "Bob",
    "x": "1,200.5",
    "y": "seven",
    "unit": "miles",
}
QUESTION = STORY_TEMPLATE.format(**ORIGINAL_VALUES)
PASSAGE = prose(7, 60)
SHORT = "who painted the blue violin first"
SERIES = "next: 2 3 5 7 11 13 17 19 23 29 31 37 41 43"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (9, PASSAGE),
    (3, SHORT),
    (4, SERIES),
    (5, "why"),
    (None, None),
]

NAMES = [
    "Tom",
    "Ann",
    "Sue",
    "Mary Jane",
    "Jean-Luc",
    "Zoë",
    "Ana Maria Ruiz",
    "Kofi",
    "Li Wei",
]
UNITS = ["km", "miles", "kg", "litres", "dollars", "hours", "feet"]
NUMBERS = ["2", "7", "15", "3.5", "1,200", "forty", "twelve"]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows, "item_id long, text string")


def wrap_in_prose(spark, texts):
    return documents(
        spark,
        [
            (n, f"{prose(n + 100, 30)} {text} {prose(99, 30)}")
            for n, text in enumerate(texts)
        ],
    )


def assert_cases(spark, items, cases) -> None:
    """Check contamination flags for cases of the form (text, expected item ID, expected ``reparameterised``)."""
    flagged_df = flag_contamination(
        wrap_in_prose(spark, [case[0] for case in cases]),
        make_benchmark_df(spark, items),
    )
    expected = [
        (n, item_id is not None, item_id, reparameterised)
        for n, (_, item_id, reparameterised) in enumerate(cases)
    ]
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "reparameterised"),
        expected,
    )


def test_flags_copies_without_false_positives(spark):
    words = PASSAGE.split()
    cases = [
        (QUESTION, 1, False),
        (QUESTION.upper().replace(" ", "!!\n"), 1, False),
        (QUESTION.title(), 1, False),
        (STORY_TEMPLATE.format(**SUBSTITUTED_VALUES), 1, True),
        (QUESTION.replace("Tom", "Mary Jane"), 1, True),
        (
            STORY_TEMPLATE.format(
                **ORIGINAL_VALUES | {"x": 8, "y": 9, "unit": "feet"}
            ).lower(),
            1,
            True,
        ),
        (
            STORY_TEMPLATE.format(
                **SUBSTITUTED_VALUES | {"c": "Eve", "d": "Max", "e": "Kim"}
            ),
            None,
            False,
        ),
        (" ".join(words[20:33]), 2, False),
        (" ".join(words[20:32]), None, False),
        (" ".join(words[20:29] + words[30:39]), 2, False),
        (f"{PASSAGE} " * 40, 2, False),
        (SHORT, 3, False),
        (SERIES, 4, False),
        ("next: " + " ".join(map(str, range(100, 140))), None, False),
    ]
    assert_cases(spark, BENCHMARK_ITEMS, cases)


def test_detects_short_numeric_and_cjk_items(spark):
    cjk_template = "小明有{}个苹果，他给了小红{}个，请问小明现在还剩几个苹果？"
    price_template = (
        "A shop sells {} pens for {} dollars. How much do {} pens cost at that price?"
    )
    ratio_template = "mix {} kg {} kg {} kg with {} l {} l {} l"
    items = [
        "Who wrote Moby Dick?",
        cjk_template.format(12, 5),
        price_template.format(2, 2, 10),
        ratio_template.format(*range(1, 7)),
        "why",
    ]
    cases = [
        (items[0], 0, False),
        ("Who wrote Middlemarch?", None, False),
        (items[1], 1, False),
        (cjk_template.format(30, 8), 1, True),
        (price_template.format(4, 6, 14), 2, True),
        (ratio_template.format(*range(11, 17)), 3, True),
        ("weights of 8 kg 9 kg 4 kg and 5 l 6 l 7 l", None, False),
        ("why", None, False),
    ]
    assert_cases(spark, list(enumerate(items)), cases)


def make_random_template(seed: int) -> str:
    """Generate a template with placeholders for two names, three numbers and a unit. One name appears three times."""
    rng = random.Random(seed)
    slots = ["{a}", "{a}", "{again}", "{b}", "{x} {unit}", "{y}", "{z}"]
    rng.shuffle(slots)
    return (
        " ".join(
            f"{prose(seed * 10 + n, rng.randint(1, 5))} {slot}"
            for n, slot in enumerate(slots)
        )
        + " then?"
    )


def fill_template(template: str, seed: int, confused: bool = False) -> str:
    rng = random.Random(seed)
    (a, b, c), (x, y, z) = rng.sample(NAMES, 3), rng.sample(NUMBERS, 3)
    return template.format(
        a=a, again=c if confused else a, b=b, x=x, y=y, z=z, unit=rng.choice(UNITS)
    )


def reference_tokenizations(text: str) -> list[list[tuple[str, str]]]:
    """Return three tokenizations as (pattern, literal) pairs: unmasked, masked, and masked except for names."""

    def mask_tokens(tokens: list[str], names: list[str]) -> list[tuple[str, str]]:
        token_types = (
            dict.fromkeys(names, "name")
            | dict.fromkeys(NUMBERS, "number")
            | dict.fromkeys(UNITS, "unit")
        )
        return [
            (token_types.get(token, token.upper()), token.upper()) for token in tokens
        ]

    word_regex = r"\d+(?:[.,]\d+)?|\w+"
    words = re.findall(word_regex, text)
    name_aware_tokens = re.findall("|".join([*NAMES, word_regex]), text)
    return [
        [(token.upper(),) * 2 for token in words],
        mask_tokens(name_aware_tokens, NAMES),
        mask_tokens(words, []),
    ]


def is_consistent(substitutions: set[tuple[str, str, str]]) -> bool:
    def count_conflicts(subs: list[tuple[str, str, str]]) -> int:
        return len(subs) - min(
            len({sub[1] for sub in subs}), len({sub[2] for sub in subs})
        )

    quantity_subs = [sub for sub in substitutions if sub[0] in ("number", "unit")]
    return not count_conflicts(
        [sub for sub in substitutions if sub[0] == "name"]
    ) and count_conflicts(quantity_subs) <= 1 + 0.15 * len(quantity_subs)


def reference_windows(tokens: list[tuple[str, str]]) -> list[tuple[int, list[str]]]:
    return [
        (start, [pattern for pattern, _ in tokens[start : start + 8]])
        for start in range(len(tokens) - 7)
    ]


def contains(text: str, item: str) -> bool:
    """Return whether the text contains the item, using a brute-force comparison of all token windows."""
    for item_tokens in reference_tokenizations(item):
        covered, unchanged = set(), set()
        for doc_tokens in reference_tokenizations(text)[:2]:
            alignments = defaultdict(set)
            for (item_start, item_window), (doc_start, doc_window) in product(
                reference_windows(item_tokens), reference_windows(doc_tokens)
            ):
                if item_window == doc_window:
                    alignments[doc_start - item_start].update(
                        range(item_start, item_start + 8)
                    )
            for offset, positions in alignments.items():
                if is_consistent(
                    {
                        (*item_tokens[pos], doc_tokens[pos + offset][1])
                        for pos in positions
                    }
                ):
                    covered |= positions
                    unchanged |= {
                        pos
                        for pos in positions
                        if item_tokens[pos][1] == doc_tokens[pos + offset][1]
                    }
        is_near_match = 2 * len(unchanged) >= len(covered) >= 0.8 * len(item_tokens)
        if len(unchanged) >= 13 or len(covered) == len(item_tokens) or is_near_match:
            return True
    return False


def test_matches_brute_force_on_generated_questions(spark):
    templates = [make_random_template(seed) for seed in range(1000, 1050)]
    items = [
        (n, fill_template(template, 5000 + n))
        for n, template in enumerate(templates[:40])
    ]
    texts = [
        fill_template(template, 100 * k + n, confused=k == 3)
        for k in range(4)
        for n, template in enumerate(templates)
    ]
    flagged_df = flag_contamination(
        wrap_in_prose(spark, texts), make_benchmark_df(spark, items)
    )
    matched_ids = [row.item_id for row in flagged_df.orderBy("doc_id").collect()]
    assert matched_ids == [
        next((n for n, item in items if contains(text, item)), None) for text in texts
    ]
    assert matched_ids[:150] == [*range(40), *[None] * 10] * 3
    assert matched_ids[150:190].count(None) >= 10


def test_shared_instruction_causes_no_false_positives_or_join_explosion(
    spark, monkeypatch
):
    instruction = "read the following question with care and give your final answer on a line of its own"
    items = [(n, f"{instruction} {prose(3000 + n, 10)}") for n in range(150)]
    match_counts = []
    original_matched_windows = decontamination.matched_windows

    def spy_matched_windows(hits, index):
        matches_df = original_matched_windows(hits, index)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(decontamination, "matched_windows", spy_matched_windows)
    assert_cases(
        spark, items, [(instruction, None, False)] * 150 + [(items[7][1], 7, False)]
    )
    assert match_counts[0] < 100


def test_aggregates_whole_windows_with_null_ids_and_duplicate_rows(spark, monkeypatch):
    def spy_contained_forms(matches_df, config):
        contained_df = original_contained_forms(matches_df, config)
        counts.extend(
            [
                matches_df.count(),
                count_max_input_rows(contained_df, "ObjectHashAggregate"),
            ]
        )
        return contained_df

    counts = []
    original_contained_forms = decontamination._contained_forms
    monkeypatch.setattr(decontamination, "_contained_forms", spy_contained_forms)
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, PASSAGE),
        (1, None),
        (2, ""),
        (3, f"{SHORT} and more words follow"),
    ]
    flagged_df = flag_contamination(
        documents(spark, rows), make_benchmark_df(spark)
    ).select("doc_id", "item_id", "coverage")
    assert_rows(
        flagged_df,
        [
            (1, 2, 1.0),
            (1, 2, 1.0),
            (None, 2, 1.0),
            (1, None, 0.0),
            (2, None, 0.0),
            (3, 3, 1.0),
        ],
    )
    window_count, aggregate_input_count = counts
    assert 0 < aggregate_input_count < 2 * window_count


def test_edge_case_rows_are_flagged_independently(spark):
    clean_rows = make_edge_case_documents()
    contaminated_rows = [
        (None, QUESTION),
        (1003, SHORT),
        (1003, SHORT),
        (8, "Why?"),
        (7, f"{prose(1, 30_000)} {PASSAGE}"),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    expected = [(doc_id, 0, 0.0) for doc_id, _ in clean_rows] + [
        (doc_id, 1 + (doc_id == 7), 1.0) for doc_id, _ in contaminated_rows
    ]
    assert_rows(
        flag_contamination(docs_df, make_benchmark_df(spark)).select(
            "doc_id", "n_items", "coverage"
        ),
        expected,
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        flag_contamination(documents(spark, []), make_benchmark_df(spark)).count() == 0
    )
    assert (
        not flag_contamination(
            documents(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_matches_ngram_overlap_reference(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W\d_]+|\d+", text.upper())
        return set(zip(*(words[offset:] for offset in range(13)), strict=False))

    conn = connect_duckdb(get_sample_data_dir("sf0.01"))
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in conn.sql("SELECT text FROM benchmark").fetchall()
        )
    )
    doc_rows = conn.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in doc_rows
    ]
    assert any(contaminated for _, contaminated in expected)
    flagged_df = queries.benchmark_contamination(spark, get_sample_data_dir("sf0.01"))
    assert_rows(flagged_df.select("doc_id", "contaminated"), expected)
