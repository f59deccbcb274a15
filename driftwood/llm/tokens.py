"""Token ids of many texts at once from a tokenizer file, encoding each distinct word once.

Byte-level tokenizers cut a text before every single space that stands between two other
characters, whatever comes before or after. Such a text is therefore split there, and the
ids of each piece are remembered by its 64-bit hash for the life of the Python worker, up
to a bound. For tokenizers of other kinds each text is encoded whole. Either way the ids are those that the
tokenizer's own library gives for the text, without added special tokens; a special token
spelled out inside a text is recognised as the library does by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cache

import numpy as np

from driftwood.llm.textblocks import IS_SPACE, Block, span_hashes

MAX_PIECES = 1_000_000

#: First bytes of the characters beyond ASCII that count as white space, among others.
_WIDE_LEADS = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)
_SOLID = ~IS_SPACE
_SOLID[_WIDE_LEADS] = False


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_digest(path: str) -> str:
    """A digest of the tokenizer file: counts made with another version are never mixed up."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


#: How byte-level tokenizers of this kind cut a text before merging bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes with their ids, if merging by lowest id equals merging in the file's order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = plain + [b for b in range(256) if b not in plain]
    byte_of = {chr(b if k < len(plain) else 256 + k - len(plain)): b for k, b in enumerate(shown)}
    vocabulary, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
    ids = [vocabulary.get(m, -1) for m in merges]
    if -1 in ids or any(a >= b for a, b in zip(ids, ids[1:])):
        return None
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}


class Encoder:
    """Encodes lists of texts to one array of ids and the offsets of each text in it."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.splits = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self.vocabulary = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            return
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_padding()
        model.no_truncation()
        self._encode = lambda texts: [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]
        self.vocabulary = [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        cutter, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        if (cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
                and not spec.get("normalizer") and (ranks := _byte_ranks(spec))
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)):
            import tiktoken

            # The same merges from the same file, several times faster.
            self._merges = tiktoken.Encoding(os.path.basename(path), pat_str=_CUTS, mergeable_ranks=ranks,
                                             special_tokens={t["content"]: t["id"] for t in added})
            self._special = [t["content"].encode() for t in added]
            self._after_space = np.array([t.startswith("\u0120") for t in self.vocabulary])
            self.splits = True
            self._forget()

    def _forget(self) -> None:
        self.known, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Remember the ids of new pieces, encoding all that hold one space, in front, in one go."""
        spaces = np.r_[0, np.cumsum(data == 32)]
        second = data[np.minimum(start + 1, len(data) - 1)]
        plain = (data[start] == 32) & (spaces[end] - spaces[start] == 1) & (end - start > 1) & _SOLID[second]
        raw = data.tobytes()
        if any(s in raw for s in self._special):
            plain &= [not any(s in raw[a:b] for s in self._special) for a, b in zip(start, end)]
        first, size = start[plain], (end - start)[plain]
        at = np.cumsum(size) - size
        joined = data[np.arange(size.sum()) + np.repeat(first - at, size)].tobytes().decode()
        new = np.array(self._merges.encode_ordinary(joined), np.uint32)
        ids, ends = [self.ids, new], [self.ends]
        if len(new):
            ends.append(len(self.ids) + np.r_[np.flatnonzero(self._after_space[new])[1:], len(new)])
        last = int(ends[-1][-1])
        for a, b in zip(start[~plain], end[~plain]):
            new = self._merges.encode(raw[a:b].decode(), allowed_special="all")
            ids.append(np.array(new, np.uint32))
            last += len(new)
            ends.append(np.array([last]))
        known = np.concatenate([self.known, hashes[plain], hashes[~plain]])
        order = np.argsort(known)
        self.codes = np.concatenate([self.codes, np.arange(len(self.codes), len(known))])[order]
        self.known, self.ids, self.ends = known[order], np.concatenate(ids), np.concatenate(ends)

    def encode(self, block: Block, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text k of the block has ``ids[offsets[k]:offsets[k + 1]]``."""
        if not self.splits:
            found = self._encode([t or "" for t in block.rows.column(column).to_pylist()])
            size = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
            return flat, np.r_[0, np.cumsum(size)]
        data, offsets = block.data, block.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        gap = np.flatnonzero(data == 32)
        gap = gap[~edge[gap] & ~edge[gap + 1]]
        before, after = data[gap - 1], data[gap + 1]
        # Some white space lies beyond ASCII; what may belong to it is not cut from its neighbours.
        closed = (before < 128) | ~np.isin(data[gap - 2], _WIDE_LEADS) & ~np.isin(data[gap - 3], _WIDE_LEADS)
        edge[gap[~IS_SPACE[before] & _SOLID[after] & closed]] = True
        start = np.flatnonzero(edge[:-1])
        end = np.r_[start[1:], len(data)]
        pieces, first, where = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > MAX_PIECES:
            self._forget()

        def unseen() -> np.ndarray:
            at = np.minimum(np.searchsorted(self.known, pieces), len(self.known) - 1)
            return self.known[at] != pieces if len(self.known) else np.ones(len(pieces), bool)

        if (new := unseen()).any():
            self._learn(pieces[new], data, start[first[new]], end[first[new]])
        codes = self.codes[np.searchsorted(self.known, pieces)]
        low, size = self.ends[codes][where], (self.ends[codes + 1] - self.ends[codes])[where]
        at = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.arange(at[-1]) + np.repeat(low - at[:-1], size)]
        return ids, at[np.searchsorted(start, offsets)]


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return Encoder(path)
