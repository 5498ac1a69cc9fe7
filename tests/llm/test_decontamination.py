import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    records,
)
from tests.support import create_df
from wardledger.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    mark_contamination,
)

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_containments(text, items):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    containments = []
    doc_shingles = {
        width: set(zip(*[words[k:] for k in range(width)])) for width in (3, 5)
    }
    for item_id, item in items:
        if item_words := re.findall(r"[^\W_]+", (item or "").lower()):
            width = min(5, len(item_words))
            item_shingles = set(zip(*[item_words[k:] for k in range(width)]))
            containments.append(
                (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            )
    return [
        (item_id, containment)
        for item_id, containment in containments
        if containment >= 0.8
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_mark_contamination_matches_brute_force(spark, block_bytes):
    items = [
        (n, generate_text(5_000 + n, n)) for n in (5, 9, 14, 20, 21, 37, 60, 130, 400)
    ]
    items += [
        (1, "alpha beta gamma"),
        (2, None),
        (3, "?!"),
        (None, generate_text(77, 30)),
        items[2],
    ]
    texts = []
    for n, (_, item) in enumerate(items):
        words = (item or "").split()
        midpoint = len(words) // 2
        texts += [
            f"{generate_text(n, 3_000)} {' '.join(words)} {generate_text(n + 100, 2_000)}",
            f"{generate_text(n)} “{'—'.join(words).title().replace('Ss', 'ß')}”",
            " ".join([*words[:midpoint], generate_text(n, 500), *words[midpoint:]]),
            *[
                f"{' '.join(words[: len(words) * percent // 100])} {generate_text(n)}"
                for percent in (70, 80, 86, 90)
            ],
        ]
    rows = [*enumerate(texts), (None, items[3][1]), *EDGE_CASE_DOCUMENTS]
    result = records(
        mark_contamination(
            create_documents_df(spark, rows),
            create_df(spark, ITEM_SCHEMA, items),
            block_bytes=block_bytes,
        )
    )
    assert get_id_text_pairs(result) == sorted(rows, key=repr)
    for row in result:
        expected = compute_expected_containments(row["text"], items)
        assert row["contaminated"] == bool(expected)
        assert row["item_ids"] == sorted({item_id for item_id, _ in expected} - {None})
        assert row["containment"] == max(
            (containment for _, containment in expected), default=0
        )
    assert 40 < sum(row["contaminated"] for row in result) < 80


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    docs = create_documents_df(
        spark, [(1, generate_text(1)), (1, generate_text(2)), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, ITEM_SCHEMA, [(7, generate_text(1, 20))])
    )
    assert clean_df.columns == docs.columns
    assert get_id_text_pairs(records(clean_df)) == [(1, generate_text(2)), (None, None)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        records(
            mark_contamination(
                create_documents_df(spark, []),
                create_df(spark, ITEM_SCHEMA, [(1, generate_text(1))]),
            )
        )
        == []
    )
    assert (
        len(
            records(
                drop_contaminated(
                    create_documents_df(spark, [(1, generate_text(1))]),
                    create_df(spark, ITEM_SCHEMA, []),
                )
            )
        )
        == 1
    )


def test_band_count_increases_for_items_smaller_than_window():
    config = ContainmentConfig()
    assert config.n_bands(32, 32) == 41 and config.n_bands(17, 32) == 64
    with pytest.raises(ValueError):
        ContainmentConfig(min_containment=0)
