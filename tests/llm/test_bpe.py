import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    records,
)
from tests.support import create_df
from wardledger.llm import bpe
from wardledger.llm.arrays import RaggedArray
from wardledger.llm.jobs import TOKENIZER_FILE, load_vocabulary
from wardledger.llm.transducer import Transducer
from wardledger.llm.vocabulary import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t '!sStdm1٣é\x1c\x85",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "😀",
    "<|endoftext|>",
    "<|",
    "aaaa" * 9,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    lexicon = Transducer.compile(
        {word.encode(): library.encode(word).ids for word in (" the", "'s", " ", "res")}
    )
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        bpe.encode_texts(pa.array(texts, pa.string()), vocabulary, lexicon).to_pylist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=4).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3),
    ),
    st.lists(st.text("ab\0", max_size=5).map(str.encode)),
)
def test_transducer_translates_only_lexicon_words(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    is_known, ids = Transducer.compile(lexicon).translate(
        RaggedArray.of_bytes(pa.array(words, pa.binary()))
    )
    assert is_known.tolist() == [word in lexicon for word in words]
    assert [row.tolist() for row in ids] == [lexicon.get(word, []) for word in words]


def test_transducer_shares_suffixes_and_memory_maps_without_copying(tmp_path):
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alk": [], b"alks": [7], b"alking": [8, 9]}
    compiled = Transducer.compile(
        {
            stem + suffix: [a, *b]
            for stem, a in stems.items()
            for suffix, b in suffixes.items()
        }
    )
    assert compiled.n_states == 9
    (tmp_path / "lexicon").write_bytes(compiled.to_bytes())
    mapped = Transducer.memory_map(str(tmp_path / "lexicon"))
    assert not mapped.keys.flags.owndata and not mapped.keys.flags.writeable
    _, ids = mapped.translate(RaggedArray.of_bytes(pa.array(["talking", "talki"])))
    assert ids.to_lists().to_pylist() == [[2, 8, 9], []]


@pytest.mark.parametrize("max_words", [0, 500])
def test_encode_decode_round_trips_edge_cases(spark, vocabulary, library, max_words):
    rows = [
        *((i, generate_text(i)) for i in range(20)),
        (20, "It's <|endoftext|> over.\n\n"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = create_documents_df(spark, rows).withColumn("token_ids", lit("stale"))
    lexicon = bpe.compile_lexicon(docs, vocabulary, max_words)
    assert lexicon.translate(RaggedArray.of_bytes(pa.array([" the"])))[0].tolist() == [
        max_words > 0
    ]
    result = records(bpe.decode(bpe.encode(docs, vocabulary, lexicon), vocabulary))
    assert get_id_text_pairs(result) == sorted(rows, key=repr)
    for row in result:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decoding_malformed_ids_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_utf8_ids = library.encode("a😀").ids[:-1]
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        [(truncated_utf8_ids,), (None,), ([64, None, -5, 10**6, 65],)],
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()]
    assert decoded == [library.decode(truncated_utf8_ids), "", "ab"]


def test_encode_handles_empty_input(spark, vocabulary):
    empty_df = create_documents_df(spark, [])
    assert (
        records(
            bpe.encode(empty_df, vocabulary, bpe.compile_lexicon(empty_df, vocabulary))
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
