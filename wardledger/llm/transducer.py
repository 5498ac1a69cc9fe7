"""A lexicon that maps words to id sequences, stored in flat arrays as a minimal acyclic finite-state transducer.

Each id is emitted on the earliest arc that determines it. Words with a common prefix share their leading states,
and words with a common suffix and the same remaining output share their trailing states (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2000).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from wardledger.llm.arrays import RaggedArray, lengths_to_offsets

# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_N_LABELS = 257

LexiconEntry = tuple[bytes, tuple[int, ...]]


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as arcs sorted by `keys`, which encode state and label. The start state has the highest id."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_ids: np.ndarray
    output_offsets: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer that maps exactly the words in `lexicon` to their ids."""
        states: dict[tuple, int] = {(): 0}
        outputs: dict[tuple[int, ...], int] = {}

        def build_state(entries: list[LexiconEntry], depth: int, n_emitted: int) -> int:
            arcs = []
            for byte, group in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                output_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else commonprefix([ids for _, ids in group])
                )
                output = outputs.setdefault(output_prefix[n_emitted:], len(outputs))
                arcs.append(
                    (byte[0], build_state(group, depth + 1, len(output_prefix)), output)
                    if byte
                    else (_END_LABEL, 0, output)
                )
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
        arc_rows = [
            (state * _N_LABELS + label, *rest)
            for arcs, state in states.items()
            for label, *rest in sorted(arcs)
        ]
        keys, targets, arc_outputs = np.array(arc_rows, np.int64).reshape(-1, 3).T
        return cls(
            keys.copy(),
            targets.astype(np.int32),
            arc_outputs.astype(np.int32),
            np.fromiter(chain.from_iterable(outputs), np.int32),
            lengths_to_offsets([len(ids) for ids in outputs]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the transducer to the Arrow IPC file format that `memory_map` reads."""
        table = pa.table(
            {
                name: RaggedArray(array, lengths_to_offsets([len(array)])).to_lists()
                for name, array in vars(self).items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a transducer from a local file, so all processes on a host share one copy."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(
            **{
                name: batch[name].values.to_numpy(zero_copy_only=True)
                for name in batch.schema.names
            }
        )

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return int(self.keys[-1]) // _N_LABELS + 1 if len(self.keys) else 1

    def translate(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up a batch of words. Return a mask of those in the lexicon and each word's ids (empty if unknown)."""
        lengths = words.lengths
        word_bytes = np.append(words.values, np.zeros(1, np.int64))
        # A word's path has one arc per byte plus an end-of-word arc.
        paths = RaggedArray(
            np.zeros(len(words.values) + len(words), np.int32),
            lengths_to_offsets(lengths + 1),
        )
        is_known = np.zeros(len(words), bool)
        active_rows = np.arange(len(words) if len(self.keys) else 0)
        states = np.full(len(active_rows), self.n_states - 1)
        depth = 0
        while len(active_rows):
            at_end = lengths[active_rows] == depth
            lookup_keys = states * _N_LABELS + np.where(
                at_end, _END_LABEL, word_bytes[words.offsets[active_rows] + depth]
            )
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            paths.values[paths.offsets[active_rows] + depth] = self.outputs[arcs]
            is_known[active_rows[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active_rows = active_rows[can_advance]
            states = self.targets[arcs[can_advance]].astype(np.int64)
            depth = depth + 1
        return is_known, RaggedArray(self.output_ids, self.output_offsets).spell(
            paths.where(np.repeat(is_known, lengths + 1))
        )
