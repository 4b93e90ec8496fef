"""A byte-level BPE vocabulary with word ends, and splitting texts into its pre-tokens.

Merging never crosses white space, so texts are cut at white space and each
distinct chunk is normalised and split once, by the tokenizer file's own rules.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from primeledger.llm.texts import sliced

# Unicode's white space; Python's own notion also counts the separators U+001C to U+001F.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Chunks whose tokens a worker remembers; the memory starts anew beyond it.
REMEMBERED = 400_000
#: Bytes of text whose chunks are told apart at once.
AT_ONCE = 4_000_000


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Vocabulary:
    """Merge ranks and ids of a ``tokenizers`` BPE file; built from the file's text inside each task."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only BPE vocabularies over bytes are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        made: dict[int, int] = {}
        self.rising = True  # whether every new pair ranks above the merge that made it
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.rising &= whole not in made and max(made.get(left, -1), made.get(right, -1)) < rank
            made[whole] = rank
            self.merges[left, right] = rank, whole
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # the rules alone: reading all tokens again would take most of the time
        rules = Tokenizer.from_str(json.dumps(
            spec | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self._single: np.ndarray | None = None
        self._pairs: tuple[np.ndarray, np.ndarray, int] | None = None
        self._normal, self._split = rules.normalizer, rules.pre_tokenizer

    def pretokens(self, chunks: list[str]) -> list[list[str | int]]:
        """The pre-tokens of texts without white space; special strings as their ids."""
        plain = [c for c in chunks if not (self._cut and self._cut.search(c))]
        known = dict(zip(plain, self._split_plain(plain), strict=True))
        for c in chunks:
            if c not in known:
                parts = [p for p in self._cut.split(c) if p]
                known[c] = [x for p in parts for x in (
                    [self.special[p]] if p in self.special else self._split_plain([p])[0])]
        return [known[c] for c in chunks]

    def _split_plain(self, chunks: list[str], at_once: int = 32) -> list[list[str]]:
        """Chunks are split together with spaces between them; a gap before a token starts the next one."""
        out: list[list[str]] = []
        for i in range(0, len(chunks), at_once):
            text = " ".join(chunks[i:i + at_once])
            end = -1
            for token, (start, stop) in self._split.pre_tokenize_str(
                    self._normal.normalize_str(text) if self._normal else text):
                if start > end:
                    out.append([])
                out[-1].append(token)
                end = stop
        return out

    def symbols(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens' single bytes in one array, each last one with the word end, and their lengths."""
        if self._single is None:
            self._single = np.full((2, 0x200), -1)
            for token, i in self.ids.items():
                body = token.removesuffix(self.end)
                if len(body) == 1:
                    self._single[int(bool(self.end) and token != body), ord(body)] = i
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        codes = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32)
        symbols = self._single[0, codes]
        last = np.cumsum(lengths) - 1
        if self.end:
            symbols[last] = self._single[1, codes[last]]
        return symbols, lengths

    def pair_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """All pairs as sorted numbers ``left * width + right``, their ranks, and the width."""
        if self._pairs is None:
            width = max(self.tokens) + 1
            keys = np.fromiter((a * width + b for a, b in self.merges), np.int64, len(self.merges))
            ranks = np.fromiter((rank for rank, _ in self.merges.values()), np.int64, len(self.merges))
            order = np.argsort(keys)
            self._pairs = keys[order], ranks[order], width
        return self._pairs

    def wholes(self) -> np.ndarray:
        """The id that each rank's merge makes."""
        return np.array([whole for _, whole in sorted(self.merges.values())], np.int64)


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of ascending places, those whose pairs share no symbol, from the left of each run of neighbours."""
    if at.size < 2:
        return at
    index = np.arange(at.size)
    start = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), index, 0))
    return at[(index - start) % 2 == 0]


def map_tokens(docs: DataFrame, text: str, schema: str, vocabulary: str,
               merge: Callable[[Vocabulary, list[str]], dict], special: Callable[[int], object],
               join: Callable[[list], Iterable[int]], gather: Callable[[pa.ListArray], dict]) -> DataFrame:
    """Run a merging method over the distinct chunks of each task's texts.

    ``merge`` gives a result for each new pre-token and ``special`` one for a special
    string's id. ``join`` makes the numbers of a chunk from the results of its pre-tokens,
    and ``gather`` the output columns from the list of each text's numbers.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    kept = [c for c in docs.columns if c != text]

    def learn(vocab: Vocabulary, chunks: list[str]) -> tuple[array, array]:
        """The numbers of new chunks, and how many each has."""
        parts = vocab.pretokens(chunks)
        merged = merge(vocab, list({p for ps in parts for p in ps if isinstance(p, str)}))
        numbers, sizes = array("i"), array("i")
        for ps in parts:
            before = len(numbers)
            numbers.extend(join([merged[p] if isinstance(p, str) else special(p) for p in ps]))
            sizes.append(len(numbers) - before)
        return numbers, sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(definition)
        place: dict[str, int] = {}  # of each remembered chunk's numbers among all
        for batch in sliced(batches, text, AT_ONCE):
            if not place or len(place) > REMEMBERED:
                place, numbers, ends = {"": 0}, np.zeros(0, np.int32), np.zeros(2, np.int32)
            texts = pc.split_pattern_regex(pc.fill_null(batch[text], ""), f"[{WHITE_SPACE}]+")
            coded = texts.flatten().dictionary_encode()
            chunks = coded.dictionary.to_pylist()
            unseen = [c for c in chunks if c not in place]
            new, sizes = learn(vocab, unseen)
            place.update(zip(unseen, range(len(place), len(place) + len(unseen))))
            numbers = np.append(numbers, np.array(new, np.int32))
            ends = np.append(ends, ends[-1] + np.cumsum(sizes, dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers)).take(
                pa.array([place[c] for c in chunks], pa.int32()).take(coded.indices))
            columns = gather(pa.ListArray.from_arrays(lists.offsets.take(texts.offsets), lists.values))
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + list(columns.values()),
                                             names=kept + list(columns))

    return docs.mapInArrow(run, schema)
