"""A byte-level BPE tokenizer compiled to a deterministic transducer that emits token counts.

The tokenizer splits a text into pieces by a pattern and merges the bytes of each piece. Both steps
need only bounded memory of the past, so together they are a finite-state machine:

- The splitter remembers which kind of piece is open. What the pattern learns by looking ahead is
  folded into the input: each byte comes with the :class:`Role` of its character.
- The merger remembers each place where the last token may have begun: the bytes since then, the
  token before, and the tokens up to there. A token can end the encoding of a text exactly if it
  stays apart from the token before it, so each byte settles the count of one more prefix.

A transition emits the tokens that all those places agree on. The whole machine has far too many
states to list, so, like a regular expression engine, we compile the transitions that the input
reaches, and forget them when they fill their space.
"""

import json
from array import array
from dataclasses import dataclass
from enum import IntEnum

import numpy as np


class Role(IntEnum):
    """The pre-tokenization class of a byte's character. A symbol is ``role << 8 | byte``."""

    END = 0
    CONTINUATION = 1
    LETTER = 2
    NUMBER = 3
    OTHER = 4
    WHITE_SPACE = 5
    LEADING_SPACE = 6
    LAST_WHITE_SPACE = 7
    SHORT_CONTRACTION = 8
    LONG_CONTRACTION = 9


START = 0

_SYMBOL_BITS = 12
_COUNT_BITS = 8
_SLOT_BITS = 21
_MOST_STATES = 400_000
_NO_TOKEN = -1
_ROOT = 0

# Knuth's multiplicative hash constant: 2^64 divided by the golden ratio, as a signed integer.
_GOLDEN = np.int64(-0x61C8864680B583EB)


@dataclass(frozen=True)
class Merges:
    """BPE merge rules. Tokens 0 to 255 are single bytes, and rule i produces token 256 + i."""

    pairs: bytes
    added_tokens: tuple[str, ...]

    @classmethod
    def from_json(cls, text: str) -> "Merges":
        """Read a ``tokenizer.json``; any kind but plain byte-level BPE is a ``ValueError``."""
        config = json.loads(text)
        _require_plain_byte_bpe(config)
        # The byte-level alphabet maps printable bytes to themselves and the rest to U+0100 onward.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = (byte for byte in range(256) if byte not in printable)
        vocab = {chr(byte): byte for byte in printable}
        vocab |= {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
        pairs = array("i")
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is not in training order"
                )
            if len(left + right) >= 1 << _COUNT_BITS:
                raise ValueError(f"the token {left + right!r} is too long")
            pairs.extend((vocab[left], vocab[right]))
            vocab[left + right] = len(vocab)
        return cls(
            pairs.tobytes(), tuple(token["content"] for token in config["added_tokens"])
        )


class Transducer:
    """A lazily compiled transducer for a set of merge rules. State ids begin at ``START``."""

    def __init__(self, merges: Merges) -> None:
        pairs = array("i", merges.pairs)
        self._lefts = pairs[::2]
        self._rights = pairs[1::2]
        self._merged: dict[int, int] = {}
        vocab = [bytes([byte]) for byte in range(256)]
        for left, right in zip(self._lefts, self._rights):
            self._merged[left << 32 | right] = len(vocab)
            vocab.append(vocab[left] + vocab[right])
        self._build_trie(vocab)
        self._keys = np.empty(1 << _SLOT_BITS, np.int64)
        self._moves = np.empty(1 << _SLOT_BITS, np.int32)
        self._forget_states()

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        if self._n_transitions + len(states) > 0.7 * len(self._keys):
            self._forget_transitions()
        keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        slots, missing = self._find(keys)
        if len(missing):
            self._compile(np.unique(keys[missing]))
            slots[missing] = self._find(keys[missing])[0]
        transitions = self._moves[slots]
        return transitions >> _COUNT_BITS, transitions & (1 << _COUNT_BITS) - 1

    def make_room(self, state: int) -> int:
        """Reset the state cache if it is full, keeping ``state``, and return that state's id."""
        if len(self._states) <= _MOST_STATES:
            return state
        serialized_state = self._states[state]
        self._forget_states()
        return self._number_of(serialized_state)

    def _build_trie(self, vocab: list[bytes]) -> None:
        self._children: dict[int, int] = {}
        self._token_at = array("i", [_NO_TOKEN])
        self._goes_on = bytearray(1)
        for token, token_bytes in enumerate(vocab):
            node = _ROOT
            for byte in token_bytes:
                self._goes_on[node] = True
                node = self._children.setdefault(node << 8 | byte, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(_NO_TOKEN)
                    self._goes_on.append(False)
            self._token_at[node] = token

    def _transition(self, key: int) -> int:
        """Map a packed (state, symbol) key to a packed (next state, emitted count) value.

        A state holds the current piece type, followed by a (trie node, previous token, count)
        triple for each candidate token start. The last candidate is the current position.
        """
        role, byte = divmod(key & (1 << _SYMBOL_BITS) - 1, 256)
        piece_type, *candidates = array("i", self._states[key >> _SYMBOL_BITS])
        if role == Role.END:
            return START << _COUNT_BITS | candidates[-1]
        piece_type, starts_piece = _SPLITS[piece_type][role]
        flushed_count = candidates[-1] if starts_piece else 0
        fields = iter((_ROOT, _NO_TOKEN, 0) if starts_piece else candidates)
        state, current = [piece_type], None
        for node, prev_token, count in zip(fields, fields, fields):
            if child := self._children.get(node << 8 | byte):
                token = self._token_at[child]
                if (
                    not current
                    and token != _NO_TOKEN
                    and self._stay_apart(prev_token, token)
                ):
                    current = (_ROOT, token, count + 1)
                if self._goes_on[child]:
                    state += (child, prev_token, count)
        state += current
        if min_count := min(state[3::3]):
            state[3::3] = [count - min_count for count in state[3::3]]
        return (
            self._number_of(array("i", state).tobytes()) << _COUNT_BITS
            | flushed_count + min_count
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding two tokens' concatenated bytes yields the same two tokens.

        Undoes their merges in reverse order, checking that no rule merges across the boundary
        before either side is consumed by its own merge. Ties go to the leftmost merge.
        """
        if left == _NO_TOKEN:
            return True
        rank_limit = len(self._lefts) + 256
        while self._merged.get(left << 32 | right, rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._rights[left - 256]
            else:
                rank_limit = right + 1
                right = self._lefts[right - 256]
        return False

    def _number_of(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot in the transition hash table and the indices of missing keys."""
        mask = len(self._keys) - 1
        slots = keys * _GOLDEN >> 64 - _SLOT_BITS & mask
        initial_misses = probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
            slots[probing] = slots[probing] + (keys[probing] * _GOLDEN >> 20 | 1) & mask
        return slots, initial_misses[self._keys[slots[initial_misses]] < 0]

    def _compile(self, keys: np.ndarray) -> None:
        transitions = np.fromiter(
            map(self._transition, keys.tolist()), np.int32, len(keys)
        )
        self._n_transitions += len(keys)
        while len(keys):
            slots = self._find(keys)[0]
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = transitions[inserted]
            keys = keys[~inserted]
            transitions = transitions[~inserted]

    def _forget_transitions(self) -> None:
        self._keys.fill(-1)
        self._n_transitions = 0

    def _forget_states(self) -> None:
        self._forget_transitions()
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number_of(array("i", [Role.END, _ROOT, _NO_TOKEN, 0]).tobytes())


def _splitter_transition(piece_type: Role, role: Role) -> tuple[Role, bool]:
    """Return the pre-tokenizer's next piece type and whether the byte starts a new piece."""
    if role == Role.CONTINUATION:
        return piece_type, False
    if piece_type == Role.LONG_CONTRACTION:
        return Role.SHORT_CONTRACTION, False
    if piece_type == Role.SHORT_CONTRACTION:
        return Role.END, False
    is_contraction = role in (Role.SHORT_CONTRACTION, Role.LONG_CONTRACTION)
    if is_contraction and piece_type in (Role.OTHER, Role.LEADING_SPACE):
        return Role.OTHER, False
    if role in (Role.LETTER, Role.NUMBER, Role.OTHER):
        return role, piece_type not in (role, Role.LEADING_SPACE)
    return role, not role == piece_type == Role.WHITE_SPACE


_SPLITS = [
    [_splitter_transition(piece_type, role) for role in Role] for piece_type in Role
]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, options))
        or any(token.get(flag) for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern can be compiled"
        )
