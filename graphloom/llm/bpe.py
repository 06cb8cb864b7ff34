"""Byte-pair encoding of whole texts into token ids, and decoding back.

The encoder never replays the merge list. An Aho-Corasick automaton over the
vocabulary finds the longest token at every position of a word, and a pair
table says whether two neighbouring tokens would have stayed apart under the
merge rules. The first segmentation whose neighbours are all compatible is
exactly the one that merging by rank produces, so a word is encoded in time
linear in its length, stepping back only where a long token has to give way.

Words repeat. The texts of a batch are cut at white space and each different
piece is encoded once; numpy then lays the ids out text by text. Beyond the batch,
each Python worker keeps the ids of words it has seen, packed as the bytes they take
in the output. Decoding gathers the token strings from one byte table by offset.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def latin(kind: str) -> str:
    """The Latin-1 characters of a general category, escaped for a character class."""
    return "".join(re.escape(chr(c)) for c in range(256) if unicodedata.category(chr(c))[0] == kind)


LATIN_SPACE = r"\t-\r \x85\xa0"
#: The word pattern of the vocabulary's pre-tokenizer, for Latin-1 texts.
LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{latin('L')}]+|[{latin('N')}]|[^{LATIN_SPACE}{latin('L')}{latin('N')}]+"
)
#: Separators that str.split() knows and the tokenizer does not.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
WORD_END = "</w>"
#: Stands for the word end inside the automaton; no byte is written as it.
END = "\0"
#: Bytes of text that are encoded together; a longer text is taken alone.
TOGETHER = 4 << 20


def is_plain(text: str, special: Iterable[str]) -> bool:
    """Whether the text is Latin-1 and holds no special token, so that its words are easy to tell apart."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return not any(s in text for s in special)


def runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and end of runs of rows whose strings stay below ``TOGETHER`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
        yield first, last
        first = last


def encode_pieces(texts: pa.Array, encode: Callable[[list[str]], list[bytes]], special: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text begins and the last one ends.

    ``encode`` gives the packed ids of strings. It is called once, with every
    different piece of the texts between ASCII white space; or with whole texts,
    if one of the ``special`` tokens could reach over several pieces.
    """
    if any(s.split() != [s] for s in special):
        packed = encode([text or "" for text in texts.to_pylist()])
        return np.frombuffer(b"".join(packed), "<u4"), np.cumsum([0] + [len(p) // 4 for p in packed])
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    pieces = split.flatten().dictionary_encode()
    # One long string is handed over faster than many short ones.
    listed = pa.ListArray.from_arrays(pa.array([0, len(pieces.dictionary)], pa.int32()), pieces.dictionary)
    different = pc.binary_join(listed, " ")[0].as_py().split(" ") if len(pieces) else []
    packed = encode(different)
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    starts = np.cumsum(sizes) - sizes
    used = pieces.indices.to_numpy()
    repeats = sizes[used]
    ends = np.concatenate([[0], np.cumsum(repeats)])
    places = np.repeat(starts[used] - ends[:-1], repeats)
    places += np.arange(len(places))
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    return np.frombuffer(b"".join(packed), "<u4")[places], ends[bounds]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairTable:
    """Merge rules, arranged to tell whether two neighbouring tokens stay apart."""

    NEVER = 1 << 40

    def __init__(self, ids: dict[str, int], merges: list[list[str]]):
        self.parts: dict[int, tuple[int, int]] = {}
        self.formed: dict[int, int] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.formed[whole] = pair, rank
        self.apart = lru_cache(maxsize=1 << 17)(self._apart)

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that touch the boundary over time, outermost last, each with
        the rank of the merge that absorbs it."""
        chain, until = [], self.NEVER
        while True:
            chain.append((token, until))
            if token not in self.parts:
                return chain[::-1]
            until = self.formed[token]
            token = self.parts[token][side]

    def _apart(self, left: int, right: int, *, merging: bool = False) -> bool:
        """Whether no merge joins ``left`` and ``right`` across their boundary.

        A pair across the boundary merges if its rank comes before the merges
        that absorb its two members; on equal ranks the leftmost pair merges
        first. With ``merging`` the final merge of the two whole tokens is
        allowed: it is then the one that forms the token under test.
        """
        a, b = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            last = i == len(a) - 1 and j == len(b) - 1
            rank = self.rank.get((x, y))
            if rank is not None and rank < x_until and rank <= y_until and not (last and merging):
                return False
            if last:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def reachable(self) -> set[int]:
        """Merged tokens that merging their own text really ends in."""
        good: set[int] = set()
        for token, (left, right) in sorted(self.parts.items(), key=lambda x: self.formed[x[0]]):
            if all(t in good or t not in self.parts for t in (left, right)):
                if self._apart(left, right, merging=True):
                    good.add(token)
        return good


class Codec:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        # The library only normalizes and splits here, so it need not hold the vocabulary a second time.
        bare = parsed | {"added_tokens": [], "model": parsed["model"] | {"vocab": {}, "merges": []}}
        self.library = Tokenizer.from_str(json.dumps(bare))
        ids = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.pairs = PairTable(ids, merges)
        merged, usable = self.pairs.parts, self.pairs.reachable()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.lengths: dict[int, int] = {}
        self.shorter: dict[int, int | None] = {}
        entries = {}
        for text, token in ids.items():
            if token in usable or token not in merged and len(text.removesuffix(WORD_END)) == 1:
                entries[text.removesuffix(WORD_END) + END * text.endswith(WORD_END)] = token
        for text, token in entries.items():
            self.automaton.add_word(text, token)
            self.lengths[token] = len(text)
            self.shorter[token] = next((entries[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in entries), None)
        self.automaton.make_automaton()
        self.letters = dict(enumerate(byte_letters()))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = Remembered(self.word, 100_000)
        self.chunks = Remembered(self.chunk, 60_000)

        names = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.table = np.frombuffer(b"".join(pieces), np.uint8)

    def segment(self, word: str) -> list[int]:
        """Token ids of one word, written in byte letters and closed by ``END``.

        The automaton deals out the longest token at each step. Where two
        neighbours would have merged differently, a shorter token takes the
        place, if need be further back, and the automaton starts anew behind it.
        """
        apart, lengths, shorter = self.pairs.apart, self.lengths, self.shorter
        longest = self.automaton.iter_long
        tokens: list[int] = []
        size = len(word)
        closed = {size - 1}  # no token begins at the word end
        at, before, ahead = 0, None, longest(word)
        while at < size:
            first = token = next(ahead)[1]
            while (after := at + lengths[token]) in closed or before is not None and not apart(before, token):
                token = shorter[token]
                while token is None:
                    if not tokens:
                        raise ValueError(f"the vocabulary cannot spell {word!r}")
                    closed.add(at)
                    at -= lengths[before]
                    token = shorter[tokens.pop()]
                    before = tokens[-1] if tokens else None
                    first = None
            tokens.append(token)
            before, at = token, after
            if token != first:
                ahead = longest(word, at)
        return tokens

    def word(self, word: str) -> bytes:
        """Packed ids of one normalized word."""
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(self.letters)
        tokens = self.segment(word + END)
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def chunk(self, chunk: str) -> bytes:
        """Packed ids of a stretch of any text without white space."""
        chunk = self.library.normalizer.normalize_str(chunk)
        spelled = [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(chunk)]
        return b"".join([struct.pack(f"<{len(t := self.segment(w + END))}I", *t) for w in spelled])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self._plain(text)
        parts = self.special_pattern.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else self._plain(p) for i, p in enumerate(parts)
        )

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; other scripts and special tokens are ruled out for all at once."""
        if not is_plain(" ".join(texts), self.special):
            return list(map(self.encode, texts))
        known = self.words.__getitem__
        return [b"".join(map(known, LATIN_WORDS.findall(t.lower()))) for t in texts]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text, as :meth:`encode` gives them; nulls count as empty."""
        coded: list[bytes] = []
        for first, last in runs(texts):
            ids, bounds = encode_pieces(texts[first:last], self.encode_many, self.special)
            view = memoryview(ids).cast("B")
            coded += [bytes(view[a:b]) for a, b in pairwise((bounds * 4).tolist())]
        return pa.array(coded, pa.binary())

    def _plain(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            odd = any(c in text for c in CONTROL_SEPARATORS)
            chunks = filter(None, SPACE.split(text)) if odd else text.split()
            return b"".join(map(self.chunks.__getitem__, chunks))
        # Latin text is its own normal form but for case.
        return b"".join(map(self.words.__getitem__, LATIN_WORDS.findall(text.lower())))

    def decode(self, ids: bytes, block: int = 1 << 18) -> str:
        """The tokens' strings joined by blanks, special tokens included."""
        tokens = np.frombuffer(ids, "<u4")
        out = []
        for i in range(0, len(tokens), block):
            part = tokens[i : i + block]
            sizes = self.sizes[part]
            ends = np.cumsum(sizes)
            places = np.repeat(self.offsets[part] - ends + sizes, sizes)
            places += np.arange(len(places))
            out.append(self.table[places].tobytes())
        return b"".join(out)[:-1].decode()


class Remembered(dict):
    """Packed ids by string: a dictionary that works out what it does not hold.

    When it is full, it becomes the older generation, and only strings that
    come up again move on. Its size is bounded, its answers never change.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int):
        super().__init__()
        self.encode, self.size, self.older = encode, size, {}

    def __missing__(self, string: str) -> bytes:
        ids = self.older.get(string)
        if ids is None:
            ids = self.encode(string)
        if len(string) < 64:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[string] = ids
        return ids


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    return Codec(spec)


def token_ids(text: Column, spec: str) -> Column:
    """Ids of each text as packed little-endian unsigned 32-bit integers (binary).

    ``spec`` is the JSON text of a tokenizer file with a lower-casing,
    byte-level, word-end vocabulary. Null and empty texts give no ids.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return codec(spec).encode_all(texts)

    return encode(text)


def token_text(ids: Column, spec: str) -> Column:
    """The text that packed ids decode to; null or empty ids give the empty text."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tool = codec(spec)
        return pa.array((tool.decode(p.as_py() or b"") for p in packed), pa.string())

    return decode(ids)


def read_spec(path: str) -> str:
    """The tokenizer file as text, to be sent to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids) and ``n_tokens``.

    Every row stays, repeated ones too. Columns of the same names are
    replaced; all others pass through unchanged.
    """
    ids = docs.withColumn("token_ids", token_ids(F.col(text), read_spec(tokenizer)))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_texts(docs: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the packed ids stand for."""
    return docs.withColumn("decoded", token_text(F.col(ids), read_spec(tokenizer)))
