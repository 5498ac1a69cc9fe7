"""Byte-level BPE encoding and decoding, using a precompiled lexicon of frequent words to speed up encoding.

Spark computes word counts over the corpus. BPE merges are applied once to the most frequent words, and the
word-to-token-ID mapping is compiled into a transducer that each executor memory-maps. Encoding looks words up
in the transducer and falls back to BPE merges on a miss, so the token IDs match the `tokenizers` library
regardless of the lexicon's contents.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, make_valid_utf8

from wardledger.llm.arrays import RaggedArray, lengths_to_offsets, iter_batch_slices
from wardledger.llm.rows import text_or_empty
from wardledger.llm.tasks import (
    UDF_BATCH_BYTES,
    make_batched_udf,
    prepare_workers,
    stage_shared_file,
)
from wardledger.llm.transducer import Transducer
from wardledger.llm.vocabulary import Vocabulary
from wardledger.scratch import materialize

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 64


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the texts and return each distinct `word` (binary) with its corpus-wide `count`."""
    prepare_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), 2 * UDF_BATCH_BYTES
            ):
                words, _ = broadcast_vocab.value.split(batch["text"][batch_slice])
                yield pa.record_batch(
                    words.to_binary().value_counts().flatten(), ["word", "count"]
                )

    partial_counts = docs.select(_valid_text().alias("text")).mapInArrow(
        count_batch_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(counts: DataFrame, n_words: int) -> DataFrame:
    """Return the top `n_words` rows by `count`.

    A histogram-based cutoff filters out most rows first; otherwise every partition would send its own top N.
    """
    counts = materialize(counts)
    min_count = 0
    n_candidates = 0
    for n_bits, n_rows in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        min_count = 2 ** (n_bits - 1)
        n_candidates = n_candidates + n_rows
        if n_candidates >= n_words:
            break
    return (
        counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(n_words)
    )


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> Transducer:
    """Compile the `max_words` most frequent words that occur at least twice, breaking ties by byte order."""
    counts = count_words(docs, vocabulary).where(
        (col("count") > 1) & (length("word") <= MAX_LEXICON_WORD_LENGTH)
    )
    frequent_words = _get_most_frequent_words(counts, max_words).toArrow()["word"]
    ids = vocabulary.merge(RaggedArray.of_bytes(frequent_words)).to_lists()
    return Transducer.compile(dict(zip(frequent_words.to_pylist(), ids.to_pylist())))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.Array:
    """Encode each text as token IDs. Each distinct word is looked up once, and BPE-merged only on a miss."""
    words, word_offsets = vocabulary.split(texts)
    dict_encoded = words.to_binary().dictionary_encode()
    distinct_words = RaggedArray.of_bytes(dict_encoded.dictionary)
    in_lexicon, lexicon_ids = lexicon.translate(distinct_words)
    ids = RaggedArray.stacked(
        [
            lexicon_ids,
            vocabulary.merge(distinct_words.take(np.flatnonzero(~in_lexicon))),
        ]
    )
    word_to_row = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    return ids.spell(
        RaggedArray(word_to_row[dict_encoded.indices.to_numpy()], word_offsets)
    ).to_lists()


def decode_token_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token IDs to text."""
    lengths = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
    ids = RaggedArray(
        pc.fill_null(id_lists.flatten(), -1).to_numpy(), lengths_to_offsets(lengths)
    )
    text_bytes = vocabulary.spellings.spell(
        ids.where((ids.values >= 0) & (ids.values < len(vocabulary.spellings)))
    )
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in text_bytes], pa.string()
    )


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Distribute the lexicon file to the executors and return its `SparkFiles` name."""
    path = stage_shared_file(spark, "lexicon.arrow", lexicon.to_bytes())
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


@lru_cache(maxsize=4)
def _memory_map_lexicon(file_name: str) -> Transducer:
    return Transducer.memory_map(SparkFiles.get(file_name))


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon: Transducer) -> DataFrame:
    """Add or replace `token_ids` by encoding the full text, without adding special tokens.

    Null or empty text yields an empty list. A special token that appears literally in the text maps to its own
    ID, and invalid UTF-8 bytes are treated as U+FFFD. Rows are encoded independently, without a shuffle.
    """
    spark = docs.sparkSession
    file_name = _distribute_lexicon(spark, lexicon)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    encode_udf = make_batched_udf(
        spark,
        lambda texts: encode_texts(
            texts, broadcast_vocab.value, _memory_map_lexicon(file_name)
        ),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(_valid_text()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` by decoding `token_ids`, keeping special tokens.

    Null and unknown IDs are skipped, a null list yields an empty string, and an incomplete UTF-8 sequence is
    replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_batched_udf(
        encoded.sparkSession,
        lambda id_lists: decode_token_ids(id_lists, broadcast_vocab.value),
        "string",
    )
    return encoded.withColumn("decoded", decode_udf(col("token_ids")))


def encode_and_decode(
    spark: SparkSession,
    vocabulary: Vocabulary,
    lexicon: Transducer,
    packed: bool = False,
) -> Column:
    """Return a struct column with the `token_ids` that `encode` would produce and their `decoded` text.

    This uses one Python worker per task, whereas chaining `encode` and `decode` uses two. If `packed` is true,
    the IDs are serialized as little-endian 32-bit integers, the format that training jobs read.
    """
    file_name = _distribute_lexicon(spark, lexicon)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        id_lists = encode_texts(
            texts, broadcast_vocab.value, _memory_map_lexicon(file_name)
        )
        ids = RaggedArray.of_lists(id_lists)
        output_ids = (
            RaggedArray(ids.values.astype("<u4"), ids.offsets).to_binary()
            if packed
            else id_lists
        )
        return pa.StructArray.from_arrays(
            [output_ids, decode_token_ids(id_lists, broadcast_vocab.value)],
            ["token_ids", "decoded"],
        )

    id_type = "binary" if packed else "array<int>"
    return make_batched_udf(
        spark, round_trip_batch, f"struct<token_ids:{id_type},decoded:string>"
    )(_valid_text())
