"""Count tokens exactly with a compiled transducer, without materializing the tokens.

A transducer reads bytes sequentially, which does not vectorize, so the input is split into chunks
that are processed in lockstep. Each chunk produces a map from its possible entry states to the exit
state and emitted token count. These maps compose associatively, so a prefix scan gives the exact
cumulative count at the end of every chunk.
"""

import re
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from cabstand.llm.batches import as_bytes, make_struct_array, apply_text_udf
from cabstand.llm.transducer import START, Merges, Role, Transducer

_CHUNK = 64
_LOOK_BACK = 24
_CHUNKS_AT_ONCE = 10_000

# This byte never occurs in valid UTF-8, so it can terminate a text and pad its last chunk.
_PADDING = 0xFF

# English contractions that the pre-tokenizer splits into separate pieces.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of its full text.

    ``tokenizer_file`` is the path to a byte-level BPE ``tokenizer.json`` on the machine that
    submits the job. Counts match the ``tokenizers`` library with no special tokens added. An added
    token that appears in the text counts as one token.

    Rows are counted independently, regardless of ids or duplicates. Null text is treated as empty,
    and invalid UTF-8 is tokenized as U+FFFD. No shuffle is required and no text is truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        merges = Merges.from_json(file.read())
    counts = apply_text_udf(
        docs, partial(_count_bytes_and_tokens, merges), "n_bytes long, n_tokens long"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def count_batch_tokens(merges: Merges, texts: list[bytes]) -> np.ndarray:
    """Count the tokens in each text of a batch, within a single task."""
    parts_by_text = [_split_on_added_tokens(merges, text) for text in texts]
    padded = [
        part + bytes([_PADDING]) * (_CHUNK - len(part) % _CHUNK)
        for parts in parts_by_text
        for part in parts
    ]
    chunks = _encode_symbols(b"".join(padded)).reshape(-1, _CHUNK)
    totals = _cumulative_token_counts(_compiled(merges), chunks)
    n_parts = np.array([len(parts) for parts in parts_by_text])
    last_chunks = (
        np.cumsum([len(part) // _CHUNK for part in padded])[np.cumsum(n_parts) - 1] - 1
    )
    return np.diff(totals[last_chunks], prepend=0) + n_parts - 1


def _count_bytes_and_tokens(merges: Merges, texts: pa.Array) -> pa.Array:
    raw = as_bytes(texts)
    valid = [
        text if text.isascii() else text.decode(errors="replace").encode()
        for text in raw
    ]
    return make_struct_array(
        n_bytes=[len(text) for text in raw], n_tokens=count_batch_tokens(merges, valid)
    )


@lru_cache(maxsize=1)
def _compiled(merges: Merges) -> Transducer:
    """Return the worker's cached transducer, so compiled transitions are reused across tasks."""
    return Transducer(merges)


def _split_on_added_tokens(merges: Merges, text: bytes) -> list[bytes]:
    present = [token for token in map(str.encode, merges.added_tokens) if token in text]
    longest_first = sorted(present, key=len, reverse=True)
    return (
        re.split(b"|".join(map(re.escape, longest_first)), text) if present else [text]
    )


def _cumulative_token_counts(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk."""
    totals, state, running_total = [], START, 0
    for offset in range(0, len(chunks), _CHUNKS_AT_ONCE):
        batch = chunks[offset : offset + _CHUNKS_AT_ONCE]
        entries, exits, counts = _build_state_maps(
            transducer, batch, transducer.make_room(state)
        )
        _compose_prefixes(exits, counts)
        totals.append(running_total + counts[:, 0])
        state = entries[-1, exits[-1, 0]]
        running_total = totals[-1][-1]
    return np.concatenate(totals)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's state map, covering every exit state of the previous chunk's map.

    Starting in state ``entries[i, k]``, chunk i emits ``counts[i, k]`` tokens and ends in state
    ``entries[i + 1, exits[i, k]]``. The state resets at every word, so most chunks need only one
    entry state. Chunks inside a repetitive run, such as a long line of dashes, need one per phase.
    """
    entries = np.append(initial_state, _predict_exit_states(transducer, chunks))[
        :, None
    ]
    exits, counts = [], []
    pending = np.arange(len(chunks))
    while len(pending):
        exit_states, emitted = _run_transducer(
            transducer, entries[pending, -1], chunks[pending]
        )
        is_new = (entries[pending + 1] != exit_states[:, None]).all(axis=1)
        entries = np.column_stack([entries, np.full(len(entries), -1)])
        entries[pending[is_new] + 1, -1] = exit_states[is_new]
        exits.append(np.zeros(len(chunks), np.int64))
        exits[-1][pending] = (entries[pending + 1] == exit_states[:, None]).argmax(
            axis=1
        )
        counts.append(np.zeros(len(chunks), np.int64))
        counts[-1][pending] = emitted
        pending = np.flatnonzero(entries[:-1, -1] >= 0)
    return entries, np.column_stack(exits), np.column_stack(counts)


def _predict_exit_states(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Predict each chunk's exit state; exact if its last few bytes include a leading space."""
    tails = chunks[:, -_LOOK_BACK:]
    seen_space = np.logical_or.accumulate(tails >> 8 == Role.LEADING_SPACE, axis=1)
    return _run_transducer(transducer, np.full(len(chunks), START), tails * seen_space)[
        0
    ]


def _run_transducer(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    total = np.zeros(len(chunks), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.advance(states, symbols)
        total += emitted
    return states, total


def _compose_prefixes(exits: np.ndarray, counts: np.ndarray) -> None:
    """Compose each chunk's map with all preceding maps in place, using a Hillis-Steele scan."""
    stride = 1
    while stride < len(exits):
        prev_exits = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], prev_exits, axis=1)
        stride *= 2


def _encode_symbols(padded: bytes) -> np.ndarray:
    """Pack each byte with its character's role. Texts must be valid UTF-8 followed by padding."""
    data = np.frombuffer(padded, np.uint8)
    roles = np.frombuffer(bytearray(padded.translate(_byte_roles())), np.uint8)
    lead_offsets = np.flatnonzero((data >= 0xC0) & (data != _PADDING))
    non_ascii = padded.translate(None, bytes([*range(0x80), _PADDING])).decode()
    code_points, inverse = np.unique(
        np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"), return_inverse=True
    )
    roles[lead_offsets] = np.array(
        [_classify_character(chr(cp)) for cp in code_points.tolist()], np.uint8
    )[inverse]

    spaces = np.flatnonzero(roles == Role.WHITE_SPACE)
    next_roles = roles[spaces + 1 + (data[spaces] >= 0xC0) + (data[spaces] >= 0xE0)]
    last_spaces = spaces[(next_roles != Role.WHITE_SPACE) & (next_roles != Role.END)]
    roles[last_spaces] = np.where(
        data[last_spaces] == ord(" "), Role.LEADING_SPACE, Role.LAST_WHITE_SPACE
    )
    for match in _CONTRACTION.finditer(padded):
        is_short = len(match[0]) == 2
        roles[match.start()] = (
            Role.SHORT_CONTRACTION if is_short else Role.LONG_CONTRACTION
        )
    return roles.astype(np.uint16) << 8 | data


@cache
def _byte_roles() -> bytes:
    ascii_roles = [_classify_character(chr(byte)) for byte in range(0x80)]
    return bytes([*ascii_roles, *[Role.CONTINUATION] * (_PADDING - 0x80), Role.END])


@lru_cache(maxsize=1 << 16)
def _classify_character(character: str) -> Role:
    """Classify a character by probing the pre-tokenizer, since Unicode versions can differ."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, role in (("a", Role.LETTER), ("1", Role.NUMBER), ("!", Role.OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return role
    return Role.WHITE_SPACE
