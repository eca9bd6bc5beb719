"""Pre-tokenisation from a tokenizer config: special tokens, normalisation and word splitting."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tagtide.llm import batches

# Printable Latin characters. They are non-combining and their character classes are stable across
# Unicode versions, so all regex engines split them the same way.
_LATIN_RANGES = ((0x21, 0x7E), (0xA1, 0x24F))
_NOT_LATIN = (
    "[^"
    + "".join(rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in _LATIN_RANGES)
    + "]"
)


class PreTokenizer:
    """Splits texts into independently encodable chunks, and chunks into words for BPE merging."""

    def __init__(self, description: dict):
        tokenizer = Tokenizer.from_str(json.dumps(description))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = [token["content"] for token in description["added_tokens"]]
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._drops_spaces = self._words_of(" a \t\n\v\f\r. ! 1") == [
            "a",
            ".",
            "!",
            "1",
        ]
        self._latin_word = self._latin_pattern(description["pre_tokenizer"])

    def chunks(self, texts: pa.Array) -> batches.TokenizedTexts:
        """Split on whitespace if the tokenizer drops it; otherwise treat each text as one chunk."""
        if self._drops_spaces:
            return batches.split_words(texts)
        encoded = texts.dictionary_encode()
        return batches.TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalised words, treating special tokens as separate words."""
        needs_fallback = pc.match_substring_regex(
            chunks, _NOT_LATIN if self._latin_word else ""
        )
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        words, offsets = [], [0]
        for chunk, fallback in zip(
            chunks.to_numpy(False), needs_fallback.to_numpy(False).tolist()
        ):
            words += (
                self._words_of(chunk)
                if fallback
                else self._latin_word.findall(chunk.lower())
            )
            offsets.append(len(words))
        return pa.ListArray.from_arrays(offsets, pa.array(words, pa.string()))

    def _words_of(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                spans = self._pre_tokenizer.pre_tokenize_str(normalized)
                words += [normalized[start:stop] for _, (start, stop) in spans]
        return words

    def _latin_pattern(self, pre_tokenizer: dict) -> regex.Pattern | None:
        """Return the word regex if matching lowercased Latin text reproduces the tokenizer."""
        first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
        if first_step["type"] != "Split" or "Regex" not in first_step["pattern"]:
            return None
        pattern = regex.compile(first_step["pattern"]["Regex"])
        probe = "".join(
            chr(code) for low, high in _LATIN_RANGES for code in range(low, high + 1)
        )
        return (
            pattern if pattern.findall(probe.lower()) == self._words_of(probe) else None
        )
