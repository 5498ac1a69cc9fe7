"""A byte-level BPE vocabulary loaded from a `tokenizers` file, with its pre-tokenization and merge rules."""

import heapq
import json
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from wardledger.llm.arrays import RaggedArray, lengths_to_offsets, mark_run_starts

# English contraction suffixes that byte-level tokenizers split off together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_MAX_BATCHED_LENGTH = 48


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify each code point by probing `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    # All letters, numbers and whitespace are in the first four Unicode planes.
    code_points = [
        code
        for code in range(0x40000)
        if code != ord(" ") and not 0xD800 <= code < 0xE000
    ]
    for _, (start, end) in pre_tokenize("".join(map(chr, code_points))):
        for probe_char, char_class in (("a", _LETTER), ("1", _NUMBER), ("\t", _BLANK)):
            if len(pre_tokenize(probe_char + chr(code_points[start]))) == 1:
                classes[code_points[start:end]] = char_class
    classes[ord(" ")] = _BLANK
    return classes


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class Vocabulary:
    """The tokens and merges loaded from a tokenizer file. Truncation and padding settings are ignored."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self._classes = _build_character_classes()
        self._byte_ids = np.array(
            [token_to_id[character] for character in alphabet], np.int64
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )
        self._rank_of = {
            token_to_id[left] << 32 | token_to_id[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        # The last entry is a sentinel rank for pairs with no merge rule, for which the index lookup returns -1.
        self._ranks = np.array([*self._rank_of.values(), len(merges)], np.int32)

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self.spellings = RaggedArray.of_bytes(
            pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]
            )
        )

    def split(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Pre-tokenize texts. Return the words as bytes, and the index of each text's first word followed by the word count.

        A word is a run of letters, numbers or other symbols with an optional leading space, a contraction
        suffix, a run of whitespace, or an added token such as the end-of-text token.
        """
        text_bytes = RaggedArray.of_bytes(texts)
        strings = [text or "" for text in texts.to_pylist()]
        text_starts = lengths_to_offsets([len(text) for text in strings])
        added_token_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_starts.tolist(), strings)
            for match in re.finditer(self._added_pattern, text)
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        is_word_start = self._word_starts(
            code_points,
            np.concatenate([text_starts, np.array(added_token_spans, int).ravel()]),
        )
        for start, end in added_token_spans:
            is_word_start[start + 1 : end] = False
        starts = np.flatnonzero(text_bytes.values >> 6 != 0b10)[
            np.flatnonzero(is_word_start)
        ]
        return RaggedArray(
            text_bytes.values, np.append(starts, len(text_bytes.values))
        ), np.searchsorted(starts, text_bytes.offsets)

    def _word_starts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word. `boundaries` are forced splits, including both ends of the text."""
        n_characters = len(code_points)
        code_points = np.pad(code_points, (0, 4))
        classes = self._classes[code_points]
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[boundaries] = True
        is_word_start = mark_run_starts(classes) | is_boundary

        # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:n_characters]

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode each word's bytes as token ids by repeatedly merging the pair with the lowest rank, leftmost first."""
        lengths = words.lengths
        needs_fallback = lengths > _MAX_BATCHED_LENGTH
        for token in map(str.encode, self._added):
            same_length_rows = np.flatnonzero(lengths == len(token))
            needs_fallback[
                same_length_rows[
                    words.values[words.offsets[same_length_rows]] == token[0]
                ]
            ] = True
        chunk_rows = [np.flatnonzero(needs_fallback)]
        chunks = [
            RaggedArray.of_lists(
                pa.array(
                    [self._merge_one(words[row]) for row in chunk_rows[0]],
                    pa.list_(pa.int64()),
                )
            )
        ]

        # Words of equal length are batched into a matrix. Rows shortened by a merge move to the next shorter batch.
        max_length = lengths[~needs_fallback].max(initial=0)
        active_rows = chunk_rows[0][:0]
        symbols = np.empty((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero((lengths == length) & ~needs_fallback)
            active_rows = np.concatenate([active_rows, new_rows])
            symbols = np.concatenate(
                [
                    symbols,
                    self._byte_ids[words.take(new_rows).values].reshape(-1, length),
                ]
            )
            has_merge, merged_symbols = self._merge_best_pairs(symbols)
            chunk_rows.append(active_rows[~has_merge])
            chunks.append(
                RaggedArray(
                    symbols[~has_merge].ravel(),
                    length * np.arange(len(chunk_rows[-1]) + 1),
                )
            )
            active_rows = active_rows[has_merge]
            symbols = merged_symbols
        token_ids = RaggedArray.stacked(chunks).take(
            np.argsort(np.concatenate(chunk_rows))
        )
        return RaggedArray(token_ids.values.astype(np.int32), token_ids.offsets)

    def _merge_best_pairs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with a mergeable pair, and those rows after applying one merge."""
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        if not pairs.size:
            return np.zeros(len(symbols), bool), pairs[:0]
        ranks = self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)
        positions = ranks.argmin(axis=1)
        best_ranks = ranks[np.arange(len(ranks)), positions]
        has_merge = best_ranks < len(self._merged_ids)
        symbols = symbols[has_merge]
        positions = positions[has_merge]
        merged_symbols = np.where(
            np.arange(pairs.shape[1]) < positions[:, None],
            symbols[:, :-1],
            symbols[:, 1:],
        )
        merged_symbols[np.arange(len(positions)), positions] = self._merged_ids[
            best_ranks[has_merge]
        ]
        return has_merge, merged_symbols

    def _merge_one(self, word: np.ndarray) -> list[int]:
        """Encode a single word of any length in O(n log n) time. An added token maps directly to its id."""
        if (added_token_id := self._added.get(word.tobytes().decode())) is not None:
            return [added_token_id]
        # A doubly linked list of symbols, where -1 marks the end of the list and positions removed by a merge.
        symbols = [*self._byte_ids[word].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(affected_pos)) is not None:
                    heapq.heappush(heap, (rank, affected_pos))
        return [symbol for symbol in symbols if symbol >= 0]
