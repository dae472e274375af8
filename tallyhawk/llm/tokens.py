"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhawk.llm.words import text_blocks

#: Bytes of text that are encoded at a time.
BLOCK_BYTES = 1 << 20
#: Words whose ids a worker remembers (about 60 MB); words beyond it are encoded once for each block.
REMEMBERED = 300_000
#: A character that is a token of its own; words that hold it are encoded apart.
_MARK = "\x01"
_AT_A_TIME = 64


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never join what white space separates.

    That holds for vocabularies that fold case and drop white space before they look for tokens. The ids equal those of
    Tokenizer.encode(text, add_special_tokens=False) on the whole text. Fewer distinct words are left when ASCII letters
    are folded beforehand and a comma or full stop stands apart from the letter before it, as it does for the tokenizer.
    """

    def __init__(self, body: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(body)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self.mark) != 1 or ids(f"A, {_MARK}  b") != [*ids("a"), *ids(","), *self.mark, *ids("b")]:
            raise ValueError("this tokenizer keeps white space or case, so words can't be encoded one by one")
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain = [x for x in words if _MARK not in x]
        texts = [f" {_MARK} ".join(plain[i : i + _AT_A_TIME]) for i in range(0, len(plain), _AT_A_TIME)]
        found = {x: np.array(self.tokenizer.encode(x, add_special_tokens=False).ids, np.uint32).tobytes() for x in words if _MARK in x}
        for k, encoding in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark[0])
            body, begins, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            for word, a, b in zip(plain[k * _AT_A_TIME : (k + 1) * _AT_A_TIME], begins, ends, strict=True):
                found[word] = body[a:b]
        return [found[x] for x in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (large_string without nulls) in a row, and the place of each text's first id."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else lower case could make a special token
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([,.])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        places = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        ids = list(map(self.known.get, words))
        new = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(new, self._encode_words([words[i] for i in new]), strict=True):
            ids[i] = x
            if len(self.known) < REMEMBERED:
                self.known[words[i]] = x
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, begins = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        out = pool[np.arange(total) + np.repeat(begins[which] - ends + lengths, lengths)]
        return out, np.concatenate([[0], ends])[places - places[0]]


@lru_cache(maxsize=1)
def word_encoder(body: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks find the words it knows."""
    return WordEncoder(body)


def encode_texts(encoder: WordEncoder, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: the place of its first text, all ids, and the place of each text's first id."""
    for begin, block in text_blocks(texts, BLOCK_BYTES):
        yield begin, *encoder.encode(block)
