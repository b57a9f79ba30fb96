"""A byte-pair tokenizer compiled into a deterministic transducer that counts tokens.

Byte-pair encoding has a prefix property: the encoding of a prefix of a word is the
encoding of a shorter prefix plus one last token, and which token that is depends only on
whether it may stand beside the token before it. A state therefore needs just the end of
the word that may still grow into a longer token, and the last token at each place there.
Each transition carries the number of tokens by which the count changes.

Transitions are worked out when a text first takes them and kept in one dense table. All
texts of a batch form one stream of symbols, cut into chunks that run side by side. A chunk
starts without knowing its state. After the first word end its state is certain, so its map
from entry to exit state is constant unless one word covers the whole chunk. A scan over
the chunks joins the maps and fills in the chunk heads.
"""

from __future__ import annotations

import json

import numpy as np

FINAL = 256  # symbols 0 to 255 are bytes inside a word, 256 to 511 the last byte of a word
UNKNOWN, START = 0, 1
CHUNK = 512
BIAS = 64  # table cells hold next_state * 128 + weight + BIAS; 0 is a missing transition
MAX_CELLS = 50_000_000


def byte_names() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class CountingTransducer:
    """States and transitions of one vocabulary with word-end tokens (``</w>``)."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        suffix, names = model["end_of_word_suffix"], byte_names()

        def symbols(token: str) -> str | None:
            ends = token.endswith(suffix) and token != suffix
            body = token[: -len(suffix)] if ends else token
            if any(c not in names for c in body):
                return None
            codes = [names[c] for c in body]
            if ends:
                codes[-1] += FINAL
            return "".join(map(chr, codes))

        self.ids = {s: i for t, i in model["vocab"].items() if (s := symbols(t))}
        self.text = {i: s for s, i in self.ids.items()}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = symbols(left), symbols(right)
            if a and b:
                self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.prefixes = {s[:n] for s in self.ids for n in range(1, len(s))}
        self.reset()

    def reset(self) -> None:
        """Forget all states; they are worked out again when next needed."""
        start = (("", -1, 0),)
        self.beside: dict[tuple[int, int], bool] = {}
        self.states = [None, start]
        self.numbers = {start: START}
        self.columns = np.full(512, -1, dtype=np.int64)
        self.width = 0
        self.table = np.zeros((1024, 64), dtype=np.int32)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens."""
        if left < 0:
            return True
        key = (left, right)
        if key not in self.beside:
            first = self.text[left]
            parts = [self.ids[c] for c in first + self.text[right]]
            while len(parts) > 1:
                found = [(m[0], i, m[1]) for i, p in enumerate(zip(parts, parts[1:]))
                         if (m := self.merges.get(p))]
                if not found:
                    break
                _, i, merged = min(found)
                parts[i:i + 2] = [merged]
            self.beside[key] = parts == [left, right]
        return self.beside[key]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state and the change of the token count."""
        if state == UNKNOWN:
            return (START if symbol >= FINAL else UNKNOWN), 0
        char = chr(symbol)
        grown = [(text + char, last, count) for text, last, count in self.states[state]]
        token, change = next((self.ids[text], count + 1) for text, last, count in grown
                             if text in self.ids and self.may_follow(last, self.ids[text]))
        if symbol >= FINAL:
            return START, change
        key = (*((text, last, count - change) for text, last, count in grown
                 if text in self.prefixes), ("", token, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], change

    def fill(self, states: np.ndarray, symbols: np.ndarray) -> None:
        """Work out the missing transitions among these."""
        for pair in np.unique(states.astype(np.int64) * 512 + symbols).tolist():
            state, symbol = divmod(pair, 512)
            column = self.columns[symbol]
            following, change = self.step(state, symbol)
            if len(self.states) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[state, column] = following * 128 + change + BIAS

    def run(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of many chunks side by side: next states and changes of the count."""
        columns = self.columns[symbols]
        cells = self.table[states, columns]
        if not cells.all():
            missing = cells == 0
            self.fill(states[missing], symbols[missing])
            cells = self.table[states, columns]
        return cells >> 7, (cells & 127) - BIAS

    def weights(self, symbols: np.ndarray) -> np.ndarray:
        """The change of the token count at each symbol of a stream of whole words."""
        if self.table.size > MAX_CELLS:
            self.reset()
        for symbol in np.unique(symbols[self.columns[symbols] < 0]).tolist():
            if self.width == self.table.shape[1]:
                self.table = np.concatenate([self.table, np.zeros_like(self.table)], axis=1)
            self.columns[symbol] = self.width
            self.width += 1
        chunks = -(-len(symbols) // CHUNK)
        padded = np.full(chunks * CHUNK, symbols[-1], dtype=np.int64)
        padded[:len(symbols)] = symbols
        lanes = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        changes = np.zeros((CHUNK, chunks), dtype=np.int8)
        leaving = np.full(chunks, UNKNOWN, dtype=np.int32)
        for i in range(CHUNK):
            leaving, changes[i] = self.run(leaving, lanes[i])
        # Chunk 0 enters at the start of a word; the others enter as their neighbour leaves.
        known = np.concatenate([[START], leaving[:-1]])
        pending = np.flatnonzero(known != UNKNOWN)
        while len(pending):
            active, states = pending, known[pending].astype(np.int32)
            whole = []
            for i in range(CHUNK):
                states, change = self.run(states, lanes[i, active])
                changes[i, active] = change
                inside = lanes[i, active] < FINAL
                active, states = active[inside], states[inside]
                if not len(active):
                    break
            else:
                whole = [(c + 1, s) for c, s in zip(active.tolist(), states.tolist())
                         if c + 1 < chunks]
            pending = np.array([c for c, _ in whole], dtype=np.int64)
            known[pending] = [s for _, s in whole]
        return changes.T.reshape(-1)[:len(symbols)]
