"""Token-level ChatML template: ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn.

Role, text and newlines are encoded separately, so no token crosses a loss mask boundary.
Special tokens are inserted as reserved ids, which ordinary text cannot encode to. Special token
strings in the text and newlines in the role are also escaped, so the decoded conversation can be
parsed unambiguously.
"""

import base64
import os
import re
from collections.abc import Collection
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from signalbox.llm.batches import iter_text_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Special tokens, assigned ids in this order after the last vocabulary id.
END_OF_TEXT, TURN_START, TURN_END = CONTROLS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)

# BPE merging is slow on very long runs without whitespace, so text is encoded in chunks.
_PIECE_CHARS = 2**13

_CONTROL_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(token[1:]) for token in CONTROLS)}))"
)
_PLAIN_OPENING = re.compile(f"<{_CONTROL_LOOKAHEAD}")
_ESCAPED_OPENING = re.compile(rf"<\\{_CONTROL_LOOKAHEAD}")


def escape(text: str) -> str:
    """Insert a backslash after the ``<`` of each special token string, even if already escaped."""
    return _PLAIN_OPENING.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Remove one level of escaping added by ``escape``."""
    return _ESCAPED_OPENING.sub("<", text)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a byte-level ``.tiktoken`` file, by default from ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    pairs = map(bytes.split, vocab_path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ChatTemplate:
    """Encodes and decodes ChatML turns with a given vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        first_special_id = max(ranks.values()) + 1
        self.reserved = {
            token: first_special_id + i for i, token in enumerate(CONTROLS)
        }

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encoding"}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tokenizer, built lazily in the process that uses it."""
        return tiktoken.Encoding(
            "chat",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens=self.reserved,
        )

    def assemble(
        self,
        turns: list[tuple[str, str]],
        roles_to_train: Collection[str],
        train_on_end: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``(role, text)`` turns and return their token ids and loss mask."""
        start = [self.reserved[TURN_START]]
        end = [self.reserved[TURN_END]]
        newline = [self.ranks[b"\n"]]
        segments, segment_mask = [], []
        for role, text in turns:
            header = self._encode(role.replace("%", "%25").replace("\n", "%0A"))
            segments += [start + header + newline, self._encode(text), end, newline]
            segment_mask += [
                False,
                role in roles_to_train,
                role in roles_to_train and train_on_end,
                False,
            ]
        offsets = np.cumsum([0, *map(len, segments)])
        segment_mask = np.array(segment_mask, bool)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        np.add.at(mask_deltas, offsets[:-1][segment_mask], 1)
        np.add.at(mask_deltas, offsets[1:][segment_mask], -1)
        ids = np.fromiter(
            (token for segment in segments for token in segment), np.int32, offsets[-1]
        )
        return ids, np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into ChatML-formatted text."""
        return self.encoding.decode(ids.tolist())

    def masked_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Return the unescaped text of each contiguous token span where ``mask`` is true."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return [
            unescape(self.decode(ids[start:end]))
            for start, end in boundaries.reshape(-1, 2)
        ]

    def _encode(self, text: str) -> list[int]:
        ids = []
        for chunk in iter_text_chunks(escape(text), _PIECE_CHARS):
            ids += self.encoding.encode_ordinary(chunk)
        return ids


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse ChatML-formatted text back into ``(role, text)`` turns."""
    turns = []
    for turn in formatted.split(TURN_START)[1:]:
        role, _, text = unescape(turn.removesuffix(f"{TURN_END}\n")).partition("\n")
        turns.append((role.replace("%0A", "\n").replace("%25", "%"), text))
    return turns
