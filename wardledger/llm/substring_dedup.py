"""Exact substring deduplication: remove passages found in an earlier document, using a partitioned suffix array.

A suffix whose longest previous factor is at least `min_length` starts a duplicate, so its first `min_length`
bytes, its *window*, are removed. Only suffixes with equal windows need to be in the same suffix array, and
they share an *anchor* (minimizer): the minimum hash of the window's short substrings. Adjacent suffixes usually
share an anchor too, and are shuffled together as one *piece* of text. Documents are partitioned into blocks of
a few megabytes and anchors into the same number of buckets. The two exchange compressed messages:

1. Each block sends its distinct anchors to the buckets, which report those that occur more than once in the
   corpus. Suffixes with a unique anchor cannot match, so most text is never sent to a bucket.
2. Each block sends its deduplicated pieces with repeated anchors. To avoid skew, suffixes with a hot anchor
   are routed individually by the hash of their full window.
3. Each bucket sorts its suffixes, computes their longest previous factors and reports the matches.
4. Each block removes the matched spans.

Hashes are only used for partitioning. Matching compares bytes, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, size, struct, when
from pyspark.sql.types import StructType

from wardledger.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64_windows,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    mark_run_starts,
)
from wardledger.llm.lots import assign_shuffle_keys
from wardledger.llm.suffix_arrays import longest_previous_factors
from wardledger.llm.tasks import apply_per_group
from wardledger.llm.words import find_runs
from wardledger.session import SHUFFLE_PARTITIONS

MIN_LENGTH = 50
BLOCK_BYTES = 6 << 20
HOT_ANCHOR_THRESHOLD = 20_000

_MIN_BLOCK_BYTES = 1 << 19
_BLOCKS_PER_TASK = 4
_BYTES_PER_ROW = 64
_WINDOW_BATCH_SIZE = 1 << 15
_SINGLE, _SHARED, _CROWDED = range(3)

_MESSAGE_SCHEMA = "to int, sender int, kind string, content binary"
_RESULT_SCHEMA = "removed_spans array<struct<start:long,end:long>>, kept binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("count", "<u2")])
# The `n` windows at `start` are duplicates if `like` is _DUPLICATE_MARKER. Otherwise they inherit the result of
# the windows at offset `like`.
_VERDICT_DTYPE = np.dtype([("start", "<i4"), ("n", "<u2"), ("like", "<i4")])
_DUPLICATE_MARKER = -1


def _build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_messages(
    sender: int, kind: str, destinations: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack the records into one compressed message per destination, preserving their order."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(destinations[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(group.tobytes())
        for group in RaggedArray(
            records.take(order), np.append(group_starts, len(order))
        )
    ]
    return pa.table(
        {
            "to": destinations[order[group_starts]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int32),
            "kind": pa.repeat(kind, len(payloads)),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the messages into parallel arrays of senders and records, sorted by sender."""
    messages = messages.sort_by("sender")
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages["content"].to_pylist())
    )
    record_counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], int
    )
    return np.repeat(messages["sender"].to_numpy(), record_counts), np.frombuffer(
        b"".join(payloads), dtype
    )


def _sort_in_corpus_order(rows: pa.Table) -> tuple[pa.Array, np.ndarray, RaggedArray]:
    """Return a block's rows, ids (nulls as the int64 maximum) and texts, sorted identically in every step."""
    rows = rows["row"].combine_chunks()
    keys = pa.table(
        {
            "doc_id": rows.field("doc_id").cast(pa.int64()),
            "text": rows.field("text").cast(pa.binary()),
        }
    )
    order = pc.sort_indices(keys, [("doc_id", "ascending"), ("text", "ascending")])
    keys = keys.take(order)
    doc_ids = pc.fill_null(keys["doc_id"], np.iinfo(np.int64).max).to_numpy()
    return rows.take(order), doc_ids, RaggedArray.of_bytes(keys["text"])


def _find_first_occurrences(pieces: np.ndarray) -> np.ndarray:
    """For each piece, return the index of the first piece with identical bytes."""
    content = np.hstack([pieces["text"], pieces["n"].copy()[:, None].view(np.uint8)])
    codes = (
        RaggedArray(content.ravel(), content.shape[1] * np.arange(len(pieces) + 1))
        .to_binary()
        .dictionary_encode()
    )
    _, first_indices, codes = np.unique(
        codes.indices.to_numpy(), return_index=True, return_inverse=True
    )
    return first_indices[codes]


def _deduplicate_within_block(
    block: int, pieces: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Return a first-occurrence mask and verdict messages for the repeats. `pieces` must be in corpus order."""
    first_indices = _find_first_occurrences(pieces)
    is_first = first_indices == np.arange(len(pieces))
    reference_starts = np.where(
        pieces["doc_id"][first_indices] < pieces["doc_id"],
        _DUPLICATE_MARKER,
        pieces["start"][first_indices],
    )
    verdicts = _build_records(
        _VERDICT_DTYPE, start=pieces["start"], n=pieces["n"], like=reference_starts
    )[~is_first]
    return is_first, _pack_messages(
        block, "verdicts", np.full(len(verdicts), block), verdicts
    )


@dataclass(frozen=True)
class _DedupStages:
    """Implements the steps in the module docstring. Each step processes the rows of one block or one bucket."""

    min_length: int
    n_buckets: int
    crowded: int

    @property
    def _anchor_bytes(self) -> int:
        return 8 * max(1, self.min_length // 16)

    @property
    def _piece_windows(self) -> int:
        """Number of substrings per window, which is also the maximum number of windows one substring can anchor."""
        return self.min_length - self._anchor_bytes + 1

    @property
    def _piece(self) -> np.dtype:
        """Piece dtype: `n` windows at block offset `start`. Buckets sort a few lanes (sub-buckets) at a time."""
        text_field = ("text", "u1", (self._piece_windows + self.min_length - 1,))
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("start", "<i4"),
                ("n", "<u2"),
                ("lane", "u1"),
                text_field,
            ]
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket id into the high 32 bits and a hash into the low 32, which suffice within one bucket."""
        hashes = mix64(hashes)
        return ((hashes >> 32) % self.n_buckets) << 32 | (hashes & 0xFFFFFFFF)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each window in `data`."""
        word_hashes = sliding_uint64_windows(data) * GOLDEN_GAMMA
        word_hashes ^= word_hashes >> 32
        min_hashes = np.zeros(len(data) - self._anchor_bytes + 1, np.uint64)
        for offset in range(0, self._anchor_bytes, 8):
            min_hashes += word_hashes[offset : offset + len(min_hashes)]
            min_hashes *= GOLDEN_GAMMA
        n_covered = 1
        while n_covered < self._piece_windows:
            step = min(n_covered, self._piece_windows - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes

    def _find_pieces(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and address of each piece in a block."""
        has_window = np.ones(len(texts.values), bool)
        tail_lengths = np.minimum(texts.lengths, self.min_length - 1)
        has_window[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        runs = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64))]
        for batch_start in range(
            0, len(texts.values) - self.min_length + 1, _WINDOW_BATCH_SIZE
        ):
            anchors = self._anchors(
                texts.values[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + self.min_length - 1
                ]
            )
            is_valid_window = has_window[batch_start : batch_start + len(anchors)]
            run_starts = np.flatnonzero(
                mark_run_starts(anchors) | mark_run_starts(is_valid_window)
            )
            is_valid_run = is_valid_window[run_starts]
            runs.append(
                (
                    batch_start + run_starts[is_valid_run],
                    np.diff(run_starts, append=len(anchors))[is_valid_run],
                    anchors[run_starts[is_valid_run]],
                )
            )
        starts, lengths, anchors = map(np.concatenate, zip(*runs))
        # In periodic text, a run of one anchor can exceed the piece size and must be split.
        n_parts = -(-lengths // self._piece_windows)
        part_offsets = self._piece_windows * concat_ranges(0, n_parts)
        n_windows = np.minimum(
            np.repeat(lengths, n_parts) - part_offsets, self._piece_windows
        )
        return (
            np.repeat(starts, n_parts) + part_offsets,
            n_windows,
            np.repeat(self._addresses(anchors), n_parts),
        )

    def _copy_out(
        self,
        doc_ids: np.ndarray,
        texts: RaggedArray,
        starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> np.ndarray:
        """Build piece records with zero-padded text. `texts.values` needs one piece width of trailing padding."""
        width = self._piece["text"].itemsize
        text = sliding_window_view(texts.values, width)[starts]
        text *= np.arange(width) < n_windows[:, None] + self.min_length - 1
        doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        return _build_records(
            self._piece,
            doc_id=doc_ids[doc_indices],
            start=starts,
            n=n_windows,
            lane=0,
            text=text,
        )

    def count_anchors(self, block: int, rows: pa.Table) -> pa.Table:
        """Step 1, per block: count the anchors and send each count to the anchor's bucket."""
        *_, texts = _sort_in_corpus_order(rows)
        *_, addresses = self._find_pieces(texts)
        addresses, counts = np.unique(addresses, return_counts=True)
        records = _build_records(
            _ANCHOR_COUNT_DTYPE,
            anchor=addresses.astype(np.uint32),
            count=np.minimum(counts, 0xFFFF),
        )
        return _pack_messages(block, "anchors", addresses >> 32, records)

    def judge_anchors(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Step 1, per bucket: classify anchors by frequency and reply with one status byte each, in request order."""
        senders, records = _unpack_messages(messages, _ANCHOR_COUNT_DTYPE)
        _, anchor_indices = np.unique(records["anchor"], return_inverse=True)
        totals = np.bincount(anchor_indices, records["count"])[anchor_indices]
        statuses = np.select(
            [totals > self.crowded, totals > 1], [_CROWDED, _SHARED], _SINGLE
        )
        return _pack_messages(bucket, "answers", senders, statuses.astype(np.uint8))

    def send_pieces(self, block: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Step 2: send the distinct pieces with repeated anchors, splitting those with hot anchors into windows."""
        _, doc_ids, texts = _sort_in_corpus_order(rows)
        starts, n_windows, addresses = self._find_pieces(texts)
        unique_addresses, anchor_indices = np.unique(addresses, return_inverse=True)
        _, statuses = _unpack_messages(messages, np.dtype(np.uint8))
        if len(statuses) != len(unique_addresses):
            raise RuntimeError("the documents changed between two passes over them")
        is_candidate = statuses[anchor_indices] != _SINGLE
        addresses = addresses[is_candidate]
        is_hot = statuses[anchor_indices[is_candidate]] == _CROWDED
        padded_texts = RaggedArray(
            np.pad(texts.values, (0, self._piece.itemsize)), texts.offsets
        )
        pieces = self._copy_out(
            doc_ids, padded_texts, starts[is_candidate], n_windows[is_candidate]
        )
        is_first, verdicts = _deduplicate_within_block(block, pieces)
        is_unsplit = is_first & ~is_hot
        window_messages = self._send_windows(
            block, doc_ids, padded_texts, pieces[is_first & is_hot]
        )
        return pa.concat_tables(
            [
                verdicts,
                self._send(block, pieces[is_unsplit], addresses[is_unsplit]),
                *window_messages,
            ]
        )

    def _send_windows(
        self, block: int, doc_ids: np.ndarray, texts: RaggedArray, pieces: np.ndarray
    ) -> Iterator[pa.Table]:
        for batch_slice in iter_batch_slices(pieces["n"], 8 * _WINDOW_BATCH_SIZE):
            starts = concat_ranges(
                pieces["start"][batch_slice], pieces["n"][batch_slice]
            )
            windows = self._copy_out(doc_ids, texts, starts, np.ones_like(starts))
            is_first, verdicts = _deduplicate_within_block(block, windows)
            windows = windows[is_first]
            hashes = np.zeros(len(windows), np.uint64)
            for column in windows["text"].T[: self.min_length]:
                hashes = hashes * GOLDEN_GAMMA + column
            yield from (verdicts, self._send(block, windows, self._addresses(hashes)))

    @staticmethod
    def _send(block: int, pieces: np.ndarray, addresses: np.ndarray) -> pa.Table:
        pieces["lane"] = addresses & 0xFF
        return _pack_messages(block, "pieces", addresses >> 32, pieces)

    def match_suffixes(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Step 3: report a bucket's duplicate windows, passing through the block-local verdicts from step 2."""
        is_piece_message = pc.field("kind") == "pieces"
        senders, pieces = _unpack_messages(
            messages.filter(is_piece_message), self._piece
        )
        _, doc_ranks = np.unique(pieces["doc_id"], return_inverse=True)
        lanes = RaggedArray(
            np.argsort(pieces["lane"], kind="stable"),
            lengths_to_offsets(np.bincount(pieces["lane"])),
        )
        matches = [(senders[:0], np.empty(0, _VERDICT_DTYPE))]
        for batch_slice in iter_batch_slices(
            lanes.lengths, 2 * _WINDOW_BATCH_SIZE // self._piece_windows
        ):
            batch_indices = lanes.values[
                lanes.offsets[batch_slice.start] : lanes.offsets[batch_slice.stop]
            ]
            if len(batch_indices):
                piece_indices, verdicts = self._find_copies(
                    pieces.take(batch_indices),
                    doc_ranks[batch_indices].astype(np.int32),
                )
                matches.append((senders[batch_indices[piece_indices]], verdicts))
        verdict_messages = _pack_messages(
            bucket, "verdicts", *map(np.concatenate, zip(*matches))
        )
        return pa.concat_tables(
            [
                verdict_messages,
                messages.filter(~is_piece_message).cast(verdict_messages.schema),
            ]
        )

    def _find_copies(
        self, pieces: np.ndarray, doc_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find runs of windows that occur in an earlier document, and return each run's piece index and verdict."""
        n_windows, (n_pieces, width) = pieces["n"], pieces["text"].shape
        suffixes = RaggedArray(
            concat_ranges(width * np.arange(n_pieces), n_windows),
            lengths_to_offsets(n_windows),
        )
        match_lengths = longest_previous_factors(
            pieces["text"].ravel(),
            suffixes.values,
            np.repeat(doc_ranks, n_windows),
            self.min_length,
        )
        runs = find_runs(suffixes, match_lengths >= self.min_length)
        piece_indices = np.repeat(np.arange(n_pieces), np.diff(runs.offsets))
        starts = (
            pieces["start"][piece_indices]
            + runs.starts
            - suffixes.offsets[piece_indices]
        )
        return piece_indices, _build_records(
            _VERDICT_DTYPE, start=starts, n=runs.lengths, like=_DUPLICATE_MARKER
        )

    def cut(
        self, block: int, rows: pa.Table, messages: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Step 4: remove the duplicate spans from a block's texts."""
        rows, _, texts = _sort_in_corpus_order(rows)
        _, verdicts = _unpack_messages(messages, _VERDICT_DTYPE)
        duplicates = verdicts[verdicts["like"] == _DUPLICATE_MARKER]
        references = verdicts[verdicts["like"] != _DUPLICATE_MARKER]
        removal_mask = np.zeros(len(texts.values), bool)
        for batch_slice in iter_batch_slices(duplicates["n"], _WINDOW_BATCH_SIZE):
            removal_mask[
                concat_ranges(
                    duplicates["start"][batch_slice], duplicates["n"][batch_slice]
                )
            ] = True
        # Two passes, because a piece can reference another whose individual windows are themselves references.
        for batch_slice in 2 * list(
            iter_batch_slices(references["n"], _WINDOW_BATCH_SIZE)
        ):
            batch = references[batch_slice]
            removal_mask[concat_ranges(batch["start"], batch["n"])] = removal_mask[
                concat_ranges(batch["like"], batch["n"])
            ]
        n_covered = 1
        while n_covered < self.min_length:
            step = min(n_covered, self.min_length - n_covered)
            removal_mask[step:] |= removal_mask[:-step].copy()
            n_covered += step
        if whole_characters:
            _expand_to_char_boundaries(removal_mask, texts.values)
        runs = find_runs(texts, removal_mask)
        starts = runs.starts - np.repeat(texts.offsets[:-1], np.diff(runs.offsets))
        spans = pa.StructArray.from_arrays(
            [starts, starts + runs.lengths], ["start", "end"]
        )
        deduplicated_texts = RaggedArray(
            texts.values[~removal_mask],
            texts.offsets - lengths_to_offsets(runs.lengths)[runs.offsets],
        )
        spans = pa.ListArray.from_arrays(pa.array(runs.offsets, pa.int32()), spans)
        return pa.table(
            {
                "row": rows,
                "removed_spans": spans,
                "kept": deduplicated_texts.to_binary(),
            }
        )


def _expand_to_char_boundaries(removal_mask: np.ndarray, data: np.ndarray) -> None:
    """Extend the mask in place to cover every byte of each partially masked UTF-8 character."""
    continuation_indices = 1 + np.flatnonzero(data[1:] >> 6 == 0b10)
    for _ in range(3):
        removal_mask[continuation_indices] |= removal_mask[continuation_indices - 1]
        removal_mask[continuation_indices - 1] |= removal_mask[continuation_indices]


def find_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `removed_spans`, byte ranges (`start`, exclusive `end`) of the UTF-8 text, and the remaining bytes as `kept`.

    A byte is removed if it is part of a `min_length`-byte substring that also occurs in a document with a smaller
    `doc_id`. Substrings are matched against the original input and never cross document boundaries. With
    `whole_characters`, spans are extended to character boundaries so that `kept` is valid UTF-8.

    All rows are kept, and null text is treated as empty. Duplicates within a document or between rows with the
    same id are not removed; null ids sort last. Input columns with either output name are replaced. A task holds
    about `block_bytes` of text, or one document if that is larger. `docs` is read more than once and recomputed
    after executor loss, so it must be deterministic.
    """
    if not 8 <= min_length <= 1000:
        raise ValueError(f"the shortest match is 8 to 1000 bytes, not {min_length}")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    n_partitions = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    keyed_docs = assign_shuffle_keys(docs, block_bytes, _BYTES_PER_ROW)
    n_blocks = max(
        1,
        math.ceil(keyed_docs.n_bytes / block_bytes),
        min(n_partitions, keyed_docs.n_bytes // _MIN_BLOCK_BYTES),
    )
    n_tasks = max(min(n_partitions, n_blocks), n_blocks // _BLOCKS_PER_TASK)
    stages = _DedupStages(min_length, n_blocks, crowded)

    def repartition_by_destination(df: DataFrame) -> DataFrame:
        # Use an explicit count because AQE would coalesce partitions by size, which understates their cost here.
        return df.repartition(n_tasks, "to")

    blocks_df = repartition_by_destination(
        keyed_docs.rows.select(pmod("lot", n_blocks).cast("int").alias("to"), "row")
    )
    counts_df = repartition_by_destination(
        apply_per_group([blocks_df], "to", stages.count_anchors, _MESSAGE_SCHEMA)
    )
    statuses_df = repartition_by_destination(
        apply_per_group([counts_df], "to", stages.judge_anchors, _MESSAGE_SCHEMA)
    )
    pieces_df = repartition_by_destination(
        apply_per_group(
            [blocks_df, statuses_df], "to", stages.send_pieces, _MESSAGE_SCHEMA
        )
    )
    verdicts_df = repartition_by_destination(
        apply_per_group([pieces_df], "to", stages.match_suffixes, _MESSAGE_SCHEMA)
    )
    remove_spans = partial(stages.cut, whole_characters=whole_characters)
    output_schema = StructType([blocks_df.schema["row"], *result_schema])
    return apply_per_group(
        [blocks_df, verdicts_df], "to", remove_spans, output_schema
    ).select("row.*", *result_schema.names)


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text` at character boundaries, keeping all columns.

    Documents whose entire text is removed are dropped. Those with no matches are unchanged, even if null or empty.
    """
    row_without_text = struct("*").withField("text", lit(""))
    spans_df = find_repeated_passages(
        docs.select("doc_id", "text", row_without_text.alias("whole")), min_length, True
    )
    is_unchanged = size("removed_spans") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept").cast("string"))
    retained_df = spans_df.where(is_unchanged | (length("kept") > 0))
    return retained_df.select(
        col("whole").withField("text", text).alias("whole")
    ).select("whole.*")
