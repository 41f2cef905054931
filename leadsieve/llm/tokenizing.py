"""Encode full texts as token ids using a ``tokenizers`` tokenizer file.

A byte-level tokenizer encodes each word independently, and most words in a corpus repeat often. For these tokenizers,
texts are split at the pre-tokenizer's own boundaries and each distinct piece is encoded once, which gives the same
ids as encoding the full texts. All other tokenizers receive the full texts.
"""

import os
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.text import decode_strings

# Per-worker cache limits. On overflow the newest entries are evicted, since common words are seen early.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 32

# Tokenizer output takes about 100 bytes per token, so encode in small batches to limit memory use.
TEXTS_PER_CALL = 64

# Latin, Greek or Cyrillic letters after an optional space, which the pre-tokenizer regex would not split.
# These pieces bypass the regex and are encoded in batches, joined by a separator byte that BPE never merges.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ϵЀ-ҁ]+$"
WORDS_PER_TEXT = 64
SEPARATOR, SEPARATOR_TOKEN = "\0", "Ā"


class TextEncoder:
    """Encodes batches of texts without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Nulls are treated as empty strings."""
        return _encode_texts(self._tokenizer, decode_strings(texts))


class CachedPieceEncoder(TextEncoder):
    """Produces the same ids several times faster by caching pieces. Requires :func:`supports_piecewise_encoding`."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.from_binary(
            pa.array(decode_strings(texts), pa.large_string()), np.uint8
        )
        split_offsets = _cuts(text_bytes)
        pieces = (
            RaggedArray(text_bytes.values, split_offsets)
            .to_binary()
            .dictionary_encode()
        )
        ids = RaggedArray.from_binary(self._look_up(pieces.dictionary), np.uint32).take(
            pieces.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(split_offsets, text_bytes.offsets)]
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._remembered.get, keys)), pa.large_binary())
        cache_misses = pieces.filter(cached_ids.is_null())
        ids = self._encode_pieces(cache_misses.cast(pa.large_string()))
        entries = zip(
            keys[cached_ids.is_null().to_numpy(zero_copy_only=False)],
            ids.to_numpy(zero_copy_only=False),
        )
        self._remembered.update(
            compress(
                entries,
                pc.binary_length(cache_misses).to_numpy() <= MAX_CACHED_PIECE_BYTES,
            )
        )
        if len(self._remembered) > MAX_CACHED_PIECES:
            self._remembered = dict(
                islice(self._remembered.items(), MAX_CACHED_PIECES // 2)
            )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN)
        words = pieces.filter(is_word).to_numpy(zero_copy_only=False).tolist()
        texts = [
            SEPARATOR.join([*words[i : i + WORDS_PER_TEXT], ""])
            for i in range(0, len(words), WORDS_PER_TEXT)
        ]
        ids = _encode_texts(self._unsplit, texts).values
        is_separator = ids == self._unsplit.token_to_id(SEPARATOR_TOKEN)
        word_ids = RaggedArray.of_lengths(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )
        non_word_ids = super().encode(pieces.filter(pc.invert(is_word)))
        piece_ids = pc.replace_with_mask(
            pa.nulls(len(pieces), pa.large_binary()), is_word, word_ids.to_binary()
        )
        return pc.replace_with_mask(
            piece_ids, pc.invert(is_word), non_word_ids.to_binary()
        )


def worker_encoder(definition: str, special_strings_are_text: bool) -> TextEncoder:
    """Build an encoder for a worker process. Tasks that share it reuse the pieces cached by earlier tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_strings_are_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        CachedPieceEncoder if supports_piecewise_encoding(tokenizer) else TextEncoder
    )(tokenizer)


def supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE with no added token that could span a split or occur in a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and [token for token in tokenizer.get_vocab() if SEPARATOR_TOKEN in token]
        == [SEPARATOR_TOKEN]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            token.content.isalpha() or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    values, lengths = [np.empty(0, np.uint32)], []
    for start in range(0, len(texts), TEXTS_PER_CALL):
        batch = texts[start : start + TEXTS_PER_CALL]
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        lengths += map(len, ids)
    return RaggedArray.of_lengths(np.concatenate(values), np.array(lengths, np.int64))


def _cuts(text_bytes: RaggedArray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of the wider context."""
    data = text_bytes.values
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | is_newline)[1:] | is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)
