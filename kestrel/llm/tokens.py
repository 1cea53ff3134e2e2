"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Characters that tokenizers treat as white space (the Unicode White_Space property).
WHITE = "\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_CACHED_LENGTH = 64
#: Bytes of pieces and their ids that a worker keeps, and those that Python needs for each beside them.
_CACHED_BYTES = 1 << 27
_ENTRY_BYTES = 200


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file; equal to encoding each text in one call.

    Pre-tokenizers never join a letter or sign to white space that follows it, so a text can be cut
    before each run of white space and its pieces encoded on their own. The ids of short pieces are
    kept (and dropped together once they take too much memory), since words repeat. Strings of
    special tokens inside a text become those tokens, as the library does by default.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._held = 0
        self._spaced: dict[str, bytes] = {}
        self._exact: dict[str, bytes] = {}

    def _look_up(self, known: dict[str, bytes], pieces: list[str], space: str) -> list[bytes]:
        """The ids of each piece; ``space`` stands before those that don't begin with a line break."""
        found = list(map(known.get, pieces))
        missing = list({p for p, ids in zip(pieces, found) if ids is None}) if None in found else []
        if not missing:
            return found
        texts = [p if p[:1] == "\n" else space + p for p in missing]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        new = {p: array("I", e.ids).tobytes() for p, e in zip(missing, encoded)}
        kept = {p: ids for p, ids in new.items() if len(p) <= _CACHED_LENGTH}
        known.update(kept)
        self._held += sum(_ENTRY_BYTES + len(ids) for ids in kept.values())
        return [new[p] if ids is None else ids for p, ids in zip(pieces, found)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            if self._held > _CACHED_BYTES:
                self._spaced.clear()
                self._exact.clear()
                self._held = 0
            words = text.replace("\n", " \n").split(" ")
            if " ".join(text.split()) == text.replace("\n", " "):  # only single spaces and line breaks between words
                first = self._look_up(self._exact, words[:1], "")
                out.append(b"".join(first + self._look_up(self._spaced, words[1:], " ")))
            else:
                out.append(b"".join(self._look_up(self._exact, _UNIT.findall(text), "")))
        return out


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
