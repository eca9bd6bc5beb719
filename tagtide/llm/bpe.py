"""Byte-pair encoding (BPE) and decoding of documents, without a shuffle.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
Trainers memory-map this format, and Spark can slice and hash it without unpacking it.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tagtide.llm import batches
from tagtide.llm.bpe_merges import MergeTable
from tagtide.llm.bpe_words import PreTokenizer
from tagtide.llm.columns import integer_divide, sanitize_utf8

ID_TYPE = np.dtype("<u4")
# Each worker caches the encodings of the first chunks it processes, up to this many bytes.
_CACHE_BYTES = 16 << 20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def load_tokenizer(filename: str, folder: str | None = None) -> dict:
    """Load a byte-level BPE config in `tokenizers` format from `folder` or `$TOKENIZER_DIR`."""
    config = json.loads(
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes()
    )
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    special_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in special_tokens
            for option in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS
        )
        or (last_step["type"], last_step.get("add_prefix_space"))
        != ("ByteLevel", False)
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
    ):
        raise ValueError(f"{filename} is not a plain byte-level BPE tokenizer")
    return config


def encode(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """Tokenise each `text` in full, returning `doc_id` and `ids` for every input row.

    The ids match the `tokenizers` library without added special tokens, truncation or padding. A
    special token that appears in the text is encoded as its id. Null or empty text yields no ids.
    Duplicate rows are encoded identically, and all other columns are ignored.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def encode_texts(record_batches: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(record_batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder_bc.value(batch["text"])}
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    return batches.map_batches(texts_df, encode_texts, "doc_id bigint, ids binary")


def decode(encoded_df: DataFrame, tokenizer: dict, readable: bool = False) -> DataFrame:
    """Decode token ids, returning `doc_id`, `ids` and `text` for every input row.

    The text matches the `tokenizers` library with special tokens kept. If the config has no
    decoder, that is the token strings joined by spaces; set `readable` to get the normalised text
    instead. Null `ids` are treated as empty, and out-of-vocabulary ids are skipped.
    """
    decoder_bc = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder(tokenizer, readable)
    )

    def decode_ids(record_batches: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(record_batches, "ids"):
            yield batch.append_column("text", decoder_bc.value(batch["ids"]))

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("ids")
    )
    return batches.map_batches(
        ids_df, decode_ids, "doc_id bigint, ids binary, text string"
    )


def token_count(ids: Column | str) -> Column:
    """Count the token ids in a packed binary value."""
    return integer_divide(octet_length(ids), ID_TYPE.itemsize)


class Encoder:
    """Encodes an array of texts into packed token ids. Its size scales with the vocabulary."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.merges = MergeTable(max(vocab.values()) + 1, merges)
        self._splitter = PreTokenizer(tokenizer)
        self._inner_symbol = np.array([vocab[char] for char in _bytes_to_unicode()])
        self._final_symbol = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()]
        )
        self._specials = {
            token["content"]: [token["id"]] for token in tokenizer["added_tokens"]
        }
        self._known_chunks = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = self._splitter.chunks(texts.cast(pa.string()))
        ids = self._chunk_ids(chunks.vocabulary).take(chunks.codes)
        packed_ids = ids.values.to_numpy().astype(ID_TYPE, copy=False)
        return batches.from_bytes(packed_ids, ids.offsets.to_numpy()[chunks.offsets])

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct chunks, encoding only the cache misses."""
        matches = pc.index_in(self._known_chunks, chunks)
        indices = np.full(len(chunks), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._known_chunks) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(new_chunks)])
        if self._known_chunks.nbytes + new_chunks.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, new_chunks]),
                ids,
            )
        return ids.take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self._splitter.words(chunks)
        n_specials = len(self._specials)
        # Prepend the special tokens so they get the first dictionary indices and skip BPE merging.
        special_tokens = pa.array(list(self._specials), pa.string())
        dict_encoded = pa.concat_arrays(
            [special_tokens, words.values]
        ).dictionary_encode()
        data, offsets = batches.to_bytes(dict_encoded.dictionary[n_specials:])
        symbols = self._inner_symbol[data]
        symbols[offsets[1:] - 1] = self._final_symbol[data[offsets[1:] - 1]]
        token_ids, token_offsets = self.merges.encode(symbols, offsets)
        merged_ids = pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), token_ids.astype(np.uint32)
        )
        special_ids = pa.array(list(self._specials.values()), merged_ids.type)
        ids_by_word = pa.concat_arrays([special_ids, merged_ids]).take(
            dict_encoded.indices[n_specials:]
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )


class Decoder:
    """Decodes an array of packed token ids into texts. Its size scales with the vocabulary."""

    def __init__(self, tokenizer: dict, readable: bool = False):
        self._to_prose = readable or tokenizer["decoder"] is not None
        suffix = tokenizer["model"].get("end_of_word_suffix") or ""
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        id_to_bytes = {}
        for token_text, token in tokenizer["model"]["vocab"].items():
            stem = token_text.removesuffix(suffix)
            decoded = bytes(char_to_byte[char] for char in stem) + (
                b"" if stem == token_text else b" "
            )
            id_to_bytes[token] = decoded if self._to_prose else token_text.encode()
        separator = b" " if self._to_prose and suffix else b""
        for token in tokenizer["added_tokens"]:
            id_to_bytes[token["id"]] = token["content"].encode() + separator
        # The last entry is a null sentinel for all ids beyond the vocabulary.
        self._spellings = pa.array(
            [id_to_bytes.get(token) for token in range(max(id_to_bytes) + 2)]
        )

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = batches.to_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            offsets = batches.lengths_to_offsets(
                token_bytes.is_valid().to_numpy(False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_bytes.drop_null()
        )
        if not self._to_prose:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if visible, else one from U+0100 up."""
    replacement_chars = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(replacement_chars)
        for char in chars
    ]
