"""Edge-case tests for every operator: nulls, empty and very long texts, duplicates, column conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import BytePairCodec
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.exact_duplicates import find_exact_duplicates
from riskloom.llm.html_text import extract_main_text
from riskloom.llm.language_model import score_language
from riskloom.llm.near_duplicates import find_near_duplicates
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.queries import VOCABULARY
from riskloom.llm.repeated_paragraphs import remove_repeated_paragraphs
from riskloom.llm.repeated_substrings import remove_repeated_substrings
from riskloom.llm.url_filter import filter_urls
from riskloom.operators.frames import create_local_df
from tests.llm.support import random_text

LONG = random_text(1, 150_000)
TWICE = random_text(2, 80)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG),
    (5, TWICE),
    (5, TWICE),
    (None, TWICE),
    (None, None),
    (1, "a\0b 😀"),
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept keep_id component_id score spans n_words n_tokens token_ids host rule n_chars held_out row home digest "
    "original result rank node root key bucket count word _ __ input_0"
).split() + ["dotted.name", "two words"]


def make_lookup_df(docs, rows, schema):
    return create_local_df(docs.sparkSession, rows, schema)


OPERATORS = {
    "urls": lambda docs: filter_urls(
        docs,
        make_lookup_df(
            docs, [("org", None, "block")], "host string, path string, action string"
        ),
        None,
        "text",
        "text",
    ),
    "quality": lambda docs: fit_quality_model(
        docs,
        make_lookup_df(
            docs,
            [(4, 1), (5, 0), (5, 0), (2, 1), (None, 1), (3, None)],
            "doc_id long, quality int",
        ),
    ).score(docs),
    "substrings": remove_repeated_substrings,
    "html": lambda docs: extract_main_text(docs, "text"),
    "language": score_language,
    "near": find_near_duplicates,
    "tokens": lambda docs: BytePairCodec.load(VOCABULARY).encode(docs),
    "paragraphs": remove_repeated_paragraphs,
    "leaks": lambda docs: find_contamination(
        docs,
        make_lookup_df(
            docs,
            [(7, TWICE), (7, TWICE), (None, "B"), (8, None), (9, "")],
            "item_id long, text string",
        ),
    ),
    "exact": find_exact_duplicates,
}


@pytest.fixture(scope="module")
def results(spark):
    """Yield futures for each operator on edge-case and empty input, run concurrently as each is mostly idle."""
    indexed_rows = [(index, *row) for index, row in enumerate(ROWS)]
    docs = create_local_df(spark, indexed_rows, "place int, doc_id long, text string")
    docs = docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")) | {"untyped": F.lit(None)}
    )

    def run_operator(operator, df):
        result_df = operator(df)
        return result_df.dtypes, sorted(result_df.collect(), key=lambda row: row.place)

    input_dfs = {"odd": docs, "empty": docs.filter("FALSE")}
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, scenario): pool.submit(
                run_operator, OPERATORS[name], input_dfs[scenario]
            )
            for name in OPERATORS
            for scenario in input_dfs
        }


def column(results, name, *fields):
    _, rows = results[name, "odd"].result()
    return [
        row[fields[0]] if len(fields) == 1 else tuple(row[field] for field in fields)
        for row in rows
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(results, name):
    dtypes, rows = results[name, "odd"].result()
    assert [(row.place, row.doc_id) for row in rows] == [
        (index, row[0]) for index, row in enumerate(ROWS)
    ]
    assert len(dtypes) == len(dict(dtypes)) and set(CONFLICTING_COLUMNS) < set(
        dict(dtypes)
    )
    assert all(
        row[col_name] == "theirs"
        for row in rows
        for col_name in CONFLICTING_COLUMNS[CONFLICTING_COLUMNS.index("row") :]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    assert results[name, "empty"].result() == (results[name, "odd"].result()[0], [])


def test_exact_duplicates(results):
    assert column(results, "exact", "keep_id") == [3, 3, 3, 4, 5, 5, 5, 3, 1]
    assert column(results, "exact", "group_size") == [4, 4, 4, 1, 3, 3, 3, 4, 1]
    kept_flags = column(results, "exact", "kept")
    assert kept_flags[:4] + sorted(kept_flags[4:6]) + kept_flags[6:] == [
        False,
        False,
        True,
        True,
        False,
        True,
        False,
        False,
        True,
    ]


def test_near_duplicates(results):
    assert column(results, "near", "component_id") == [1, 2, 3, 4, 5, 5, 5, None, 1]
    assert column(results, "near", "n_shingles") == [0, 0, 0, 149_996, 76, 76, 76, 0, 1]
    kept_flags = column(results, "near", "kept")
    assert kept_flags[:4] + sorted(kept_flags[4:6]) + kept_flags[6:] == [True] * 4 + [
        False,
        True,
        False,
        True,
        True,
    ]


def test_repeated_substrings(results):
    assert column(results, "substrings", "kept_bytes") == [
        (text or "").encode() * (text != TWICE) for _, text in ROWS
    ]


def test_repeated_paragraphs(results):
    kept_texts = column(results, "paragraphs", "kept_text")
    assert kept_texts[:4] + sorted(kept_texts[4:6]) + kept_texts[6:] == [
        None,
        "",
        " \n\t",
        LONG,
        "",
        TWICE,
        "",
        None,
        ROWS[-1][1],
    ]


def test_benchmark_contamination(results):
    clean, contaminated = (0, 0, []), (80, 80, ["7"])
    expected = (
        [clean] * 3 + [(150_000, 0, [])] + [contaminated] * 3 + [clean, (3, 1, [])]
    )
    assert column(results, "leaks", "n_words", "n_hit", "item_ids") == expected


def test_language_scores(results):
    assert column(results, "language", "n_tokens") == [
        1,
        1,
        1,
        150_001,
        81,
        81,
        81,
        1,
        3,
    ]
    scores = column(results, "language", "score")
    assert all(-1e7 < score < 0 for score in scores)
    assert scores[4:7] == pytest.approx([scores[4]] * 3) and scores[
        :3
    ] == pytest.approx([scores[7]] * 3)


def test_quality_scores(results):
    scores = column(results, "quality", "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0.5] * 3 and scores[4] == scores[5] == scores[6] < scores[3]


def test_tokenization_round_trip(results):
    bytes_by_rank = {
        rank: token_bytes
        for token_bytes, rank in BytePairCodec.load(VOCABULARY).ranks.items()
    }
    decoded = [
        b"".join(map(bytes_by_rank.get, ids)).decode()
        for ids in column(results, "tokens", "token_ids")
    ]
    assert decoded == [text or "" for _, text in ROWS]


def test_html_extraction(results):
    assert column(results, "html", "text") == [(text or "").strip() for _, text in ROWS]
    assert column(results, "html", "n_chars") == [
        len((text or "").strip()) for _, text in ROWS
    ]


def test_url_filter(results):
    assert set(column(results, "urls", "host", "path", "rule", "verdict")) == {
        ("", "", None, "allow")
    }
