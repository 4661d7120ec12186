"""Encode text as token ids, using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

BYTES_PER_TOKEN_ID = 4
MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 200
_PROBE_TEXT = "It's  one\tTEXT,\n\nof 12 (odd) words\r\n é !"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "pass the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def token_ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as unsigned 32-bit integers, little-endian to match Arrow."""
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Return a function that encodes UTF-8 texts in the format of `token_ids_to_bytes`.

    `definition` is the content of a vocabulary file. A tokenizer that discards whitespace gives a
    word the same ids in any context, so each worker caches them and encodes only unseen words. Any
    other tokenizer is called on full texts.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    token_encoder = _TokenEncoder(Tokenizer.from_str(definition))
    probe = [_PROBE_TEXT.encode()]
    per_word_ids = b"".join(token_encoder.whole(probe[0].split()))
    return (
        token_encoder.by_words
        if [per_word_ids] == token_encoder.whole(probe)
        else token_encoder.whole
    )


class _TokenEncoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def whole(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text with a single tokenizer call."""
        return [
            token_ids_to_bytes(self._encode(text.decode(errors="replace")).ids)
            for text in texts
        ]

    def by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each distinct word once, then reassemble the token ids for each text."""
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        offsets = words.offsets
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        del words
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. At `MAX_CACHE_BYTES`, evict all other cached words."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batch_starts = range(0, len(misses), WORDS_PER_CALL)
        new_batches = [
            self._encode_words(misses.slice(start, WORDS_PER_CALL))
            for start in batch_starts
        ]
        new_entries = pa.Table.from_batches(new_batches, hits.schema).combine_chunks()
        retained = self._known if self._known.nbytes < MAX_CACHE_BYTES else hits
        self._known, lookup = (
            pa.concat_tables([entries, new_entries]) for entries in (retained, hits)
        )
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words in a single call, then split the ids by word using the token offsets."""
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._encode(" ".join(texts))
        word_starts = list(accumulate((len(text) + 1 for text in texts), initial=0))
        byte_offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * BYTES_PER_TOKEN_ID
        )
        ids = token_ids_to_bytes(encoding.ids)
        ids_per_word = [
            ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
        ]
        return pa.record_batch({"word": words, "ids": ids_per_word})

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)
