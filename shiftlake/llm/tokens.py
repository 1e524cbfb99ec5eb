"""Tokenize documents into bounded-length chunks of token ids.

Ids are stored as binary values of little-endian unsigned 32-bit integers, which a data loader can
use without conversion.
"""

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shiftlake.llm import arrays
from shiftlake.llm.rows import select_id_and_text
from shiftlake.llm.workers import map_blocks

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\a"


def token_chunks(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of up to ``max_tokens``.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``doc_tokens`` and
    ``ids``. A null or empty text yields only ``eos_id``. Only the driver reads ``tokenizer_file``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_block(block: pa.RecordBatch) -> pa.Table:
        encoded = _get_encoder(definition.value).encode(block["text"].fill_null(""))
        with_eos = pc.binary_join_element_wise(encoded, eos_bytes, b"")
        lengths = pc.binary_length(with_eos).to_numpy() // ID_TYPE.itemsize
        chunk_counts = -(-lengths // max_tokens)
        doc_offsets = arrays.lengths_to_offsets(lengths)
        doc_indices = arrays.lengths_to_segment_ids(chunk_counts)
        starts = arrays.concat_ranges(0, chunk_counts) * max_tokens
        chunk_offsets = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "doc_tokens": lengths[doc_indices],
                "ids": arrays.as_binary(
                    arrays.from_binary(with_eos, ID_TYPE), chunk_offsets
                ),
            }
        )

    schema = "doc_id long, start long, doc_tokens long, ids binary"
    return map_blocks(select_id_and_text(docs), tokenize_block, schema)


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that marks word ends and drops whitespace encodes each word independently. In that
    case, each distinct word is encoded once and cached, which is several times faster. The cache
    uses Arrow arrays because Python objects would double a worker's memory usage.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_by_word = bool(word_suffix) and not self._encode(" \t\n\v\f\r")
        self._divider = np.frombuffer(self._encode(_WORD_SEPARATOR), ID_TYPE)
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._is_by_word:
            return pa.array(map(self._encode, texts.to_pylist()), pa.binary())
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_array.dictionary.cast(pa.string())).take(
            dict_array.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        cache_indices = pc.index_in(words, cached["word"].combine_chunks())
        new_words = words.filter(cache_indices.is_null())
        id_batches = map(
            self._encode_together, batched(new_words.to_pylist(), _WORDS_PER_CALL)
        )
        new_ids = pa.array(chain.from_iterable(id_batches), pa.binary())
        # Frequent words appear early, so a full cache stops adding entries instead of evicting.
        if len(new_words) and len(self._known) < WORD_CACHE_SIZE:
            is_short = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            new_entries = pa.table({"word": new_words, "ids": new_ids}).filter(is_short)
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        cached_ids = cached["ids"].combine_chunks().take(cache_indices)
        return pc.replace_with_mask(cached_ids, cache_indices.is_null(), new_ids)

    def _encode_together(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode a batch of words in one call and split the ids on a separator token.

        Falls back to one call per word if a word contains the separator or it is not one token.
        """
        ids = self._encode(f" {_WORD_SEPARATOR} ".join([*words, ""]))
        is_separator = np.isin(np.frombuffer(ids, ID_TYPE), self._divider)
        ends = (np.flatnonzero(is_separator) * ID_TYPE.itemsize).tolist()
        if len(self._divider) != 1 or len(ends) != len(words):
            return list(map(self._encode, words))
        starts = [0, *(end + ID_TYPE.itemsize for end in ends)]
        return [ids[start:end] for start, end in zip(starts, ends)]

    def _encode(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder, single-threaded as a Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
