"""A common interface to Hugging Face and SentencePiece tokenizers.

Encoders never add special tokens, truncate or pad. Along with token ids and offsets, they report
which tokens start a word, meaning a span of text that is encoded independently of its neighbours.
`lookahead` is the number of characters after a word that can affect where it ends.
`breaks_before_spaces` indicates that a text can safely be split before any space that follows a
printing character, and the parts encoded separately.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haulyard.llm.arrays import run_start_mask

# Number of characters a split pattern may read past a word, e.g. for the contraction 'll.
_PATTERN_LOOKAHEAD = 4
# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


def _build_token_array(
    ids: list[int], offsets: Iterable[tuple[int, int]]
) -> np.ndarray:
    bounds = np.fromiter(chain.from_iterable(offsets), np.int64).reshape(-1, 2)
    return np.column_stack([np.array(ids, np.int64), bounds])


class JsonEncoder:
    """Encoder for a `tokenizers` JSON file. Its pre-tokenizer defines the word boundaries."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.lookahead = (
            max((len(t.content) for t in added_tokens), default=0) + _PATTERN_LOOKAHEAD
        )
        self.breaks_before_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )

    def lengths(self, texts: list[str]) -> Iterator[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return an (id, start, stop) row per token and a mask of the tokens that start a word."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return _build_token_array(encoding.ids, encoding.offsets), run_start_mask(
            np.array(encoding.word_ids)
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece model.

    A word starts at each run of spaces, unless the vocabulary has a piece that spans that boundary.
    """

    lookahead = _PATTERN_LOOKAHEAD
    # The model may prepend a space (the dummy prefix) to each text.
    breaks_before_spaces = False

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._has_words = not any(
            map(re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search, pieces)
        )

    def lengths(self, texts: list[str]) -> Iterator[int]:
        return map(len, self._model.encode(texts, num_threads=1))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return an (id, start, stop) row per token and a mask of the tokens that start a word."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        is_word_start = [
            self._has_words
            and piece.startswith(_SPACE_MARK)
            and not prev_piece.endswith(_SPACE_MARK)
            for prev_piece, piece in pairwise(["", *encoding["pieces"]])
        ]
        return _build_token_array(encoding["ids"], encoding["offsets"]), np.array(
            is_word_start, bool
        )


Encoder = JsonEncoder | SentencePieceEncoder


def read_encoder(path: str) -> Callable[[], Encoder]:
    """Read a `.json` or `.model` file and return an encoder factory that can run on executors."""
    encoder_cls = {".json": JsonEncoder, ".model": SentencePieceEncoder}.get(
        Path(path).suffix
    )
    if encoder_cls is None:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return partial(encoder_cls, Path(path).read_bytes())
