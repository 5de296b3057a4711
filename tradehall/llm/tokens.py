"""Encode texts as token IDs with a pretrained tokenizer from the ``tokenizers`` library."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tradehall.llm.batches import TokenizedTexts, sizes_to_offsets, split_words

TOKEN_DTYPE = np.dtype("<u4")

# Latin-1 letters, which behave the same in every Unicode version, and common trailing punctuation.
_LOWERCASE = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_PUNCTUATION = ".,;:!?"

_WORDS_PER_BATCH = 500


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return Encoder(definition)


class Encoder:
    """Batch encoder that produces exactly the same IDs as the tokenizer, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes words independently. Most
    words in a batch are duplicates, so each distinct word is encoded once, and words with only lowercase letters
    skip normalization. A probe string checks whether this fast path applies; otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._full = Tokenizer.from_str(definition)
        self._full.no_truncation()
        self._full.no_padding()
        self._bare = Tokenizer(self._full.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = getattr(self._full.model, "end_of_word_suffix", None)
        vocabulary = self._full.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        probe = f"{_UPPERCASE}{_PUNCTUATION} \t\n\v\f\r{_LOWERCASE}"
        normalized_probe = f"{_UPPERCASE.lower()} {_PUNCTUATION} {_LOWERCASE}"
        self._by_words = bool(suffix) and _encode_text(
            self._full, probe
        ) == _encode_text(self._bare, normalized_probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all ``texts``, and each text's offsets into that array."""
        if not self._by_words:
            encoded = [_encode_text(self._full, text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), TOKEN_DTYPE
            ), sizes_to_offsets([len(ids) for ids in encoded])
        words = split_words(texts)
        normalized = split_words(_normalize_words(words.distinct))
        encoded = _concat_token_ids(
            words,
            _concat_token_ids(normalized, self._encode_words(normalized.distinct)),
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_lowercase = pc.match_substring_regex(words, f"^[{_LOWERCASE}]+$").to_numpy(
            zero_copy_only=False
        )
        lowercase_ids = (
            _encode_text(self._bare, " ".join(batch))
            for batch in _batch_words(words.filter(is_lowercase))
        )
        ids = [np.fromiter(chain.from_iterable(lowercase_ids), TOKEN_DTYPE)]
        lengths = [
            np.diff(np.flatnonzero(np.isin(ids[0], self._word_ends)), prepend=-1)
        ]
        for batch in _batch_words(words.filter(~is_lowercase)):
            encoding = self._full.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )

        lowercase_first = pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )
        return lowercase_first.take(
            np.argsort(np.argsort(~is_lowercase, kind="stable"))
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _batch_words(words: pa.Array) -> list[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return [
        word_list[start : start + _WORDS_PER_BATCH]
        for start in range(0, len(word_list), _WORDS_PER_BATCH)
    ]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase Latin-1 words and split off trailing punctuation, so "Word," reuses the encoding of "word"."""
    is_latin1_word = pc.match_substring_regex(
        words, f"^[{_LOWERCASE}{_UPPERCASE}]+[{_PUNCTUATION}]?$"
    )
    normalized = pc.utf8_lower(words)
    for char in _PUNCTUATION:
        normalized = pc.replace_substring(normalized, char, f" {char}")
    return pc.if_else(is_latin1_word, normalized, words)


def _concat_token_ids(words: TokenizedTexts, token_ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token sequence from its ``words``, given the ``token_ids`` of each distinct word."""
    ordered_ids = token_ids.take(words.ids)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(words.offsets), ordered_ids.values
    )
