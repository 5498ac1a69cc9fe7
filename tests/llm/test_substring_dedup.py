import re
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    records,
)
from tests.support import get_executed_plan, get_sample_extract_path
from wardledger.llm.jobs import repeated_passages
from wardledger.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from wardledger.llm.suffix_arrays import longest_previous_factors


def deduplicate_brute_force(rows, min_length):
    """Return the expected removed spans and remaining bytes for each (id, text) pair."""
    seen_windows, results = set(), {}
    for _, same_id_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), lambda row: row[0]
    ):
        new_windows = set()
        for doc_id, text in same_id_rows:
            data = (text or "").encode()
            mask = bytearray(len(data))
            for start in range(len(data) - min_length + 1):
                new_windows.add(window := data[start : start + min_length])
                if window in seen_windows:
                    mask[start : start + min_length] = b"x" * min_length
            spans = [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"x+", mask)
            ]
            results[doc_id, text] = spans, bytes(
                byte for byte, is_removed in zip(data, mask) if not is_removed
            )
        seen_windows |= new_windows
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 5)),
        min_size=4,
        max_size=40,
    )
)
def test_longest_previous_factors_match_brute_force(pairs):
    data = bytes(byte for byte, _ in pairs)
    positions = [position for _, position in pairs[:-3]]
    prefixes = [data[start : start + 4] for start in range(len(positions))]
    expected = [
        max(
            (
                len(commonprefix([prefix, other]))
                for other, pos in zip(prefixes, positions)
                if pos < limit
            ),
            default=0,
        )
        for prefix, limit in zip(prefixes, positions)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), np.array(positions), 4
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 30_000},
        {"block_bytes": 30_000, "crowded": 2},
        {"min_length": 13, "crowded": 5},
    ],
    ids=["defaults", "many blocks", "crowded anchors", "short matches"],
)
def test_spans_match_brute_force(spark, options):
    passage = generate_text(1, 60)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        *[
            f"{generate_text(10 + i, 30)} {passage[i:]} {generate_text(50 + i, 30)}"
            for i in range(40)
        ],
        *[generate_text(2)] * 20,
        *[
            digits,
            digits[:49],
            digits[:50],
            f"{digits[:50]}{digits[60:110]}",
            f"{digits[:50]}-{digits[60:110]}",
        ],
        *[
            generate_text(3)[:-20],
            generate_text(3)[-20:] + generate_text(4),
            generate_text(3)[-45:] + generate_text(4)[:10],
        ],
        *[
            generate_text(5) * 4,
            generate_text(5) * 3,
            "ab" * 900,
            "ba" * 40,
            "z" * 49,
            "z" * 500,
            "\0" * 70,
            "\0" * 60,
        ],
    ]
    rows = [
        *((7 * i % len(texts), text) for i, text in enumerate(texts)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"kept": lit("stale"), "seen_at": timestamp_seconds(lit(0))}
    )
    actual = records(find_repeated_passages(docs_df, **options))
    expected = deduplicate_brute_force(rows, options.get("min_length", 50))
    assert get_id_text_pairs(actual) == sorted(rows, key=repr)
    for row in actual:
        assert (row["removed_spans"], row["kept"]) == expected[
            row["doc_id"], row["text"]
        ]


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = "x" * 25 + "y" * 25
    docs_df = create_documents_df(
        spark,
        [(1, f"ä{passage}é"), (2, f"<Ĥ{passage}è>"), (3, passage), (4, None), (5, "")],
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert get_id_text_pairs(records(deduplicated_df)) == [
        (1, f"ä{passage}é"),
        (2, "<>"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(find_repeated_passages(create_documents_df(spark, []))) == []


def test_plan_scans_once_and_reuses_shuffle(spark):
    plan = get_executed_plan(
        repeated_passages(spark, get_sample_extract_path("sf0.001"))
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_duplicate_rows_get_same_result_across_blocks(spark):
    duplicate_row = (50, f"{generate_text(1, 30)} {generate_text(50, 30)}")
    rows = [
        (1, generate_text(1, 30)),
        *[duplicate_row] * 300,
        (99, f"{generate_text(99, 30)} {generate_text(50, 30)}"),
    ]
    actual = records(
        find_repeated_passages(create_documents_df(spark, rows), block_bytes=20_000)
    )
    expected = deduplicate_brute_force(rows, 50)
    assert get_id_text_pairs(actual) == sorted(rows, key=repr)
    assert all(
        (row["removed_spans"], row["kept"]) == expected[row["doc_id"], row["text"]]
        for row in actual
    )
