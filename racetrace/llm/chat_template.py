"""Render a conversation to text, token ids and a loss mask, and parse these back."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from racetrace.llm.arrays import lengths_to_offsets, find_run_offsets, get_text_buffers
from racetrace.llm.tokens import TokenEncoder, is_plain_byte_level_bpe

Turn = tuple[str, str]
# The rendered text and the [start, end) byte offsets of each span that contributes to the loss.
RenderedText = tuple[str, np.ndarray]

_DEFAULT_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}

# A byte-level vocabulary maps non-printable bytes to the code points from 256 upward, in this order.
_NON_PRINTABLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256))


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a conversation's turns. A marker's first character must not occur later in any marker.

    Attributes:
        start: the marker that begins the conversation.
        roles: the prefix and suffix of a turn for each role. The suffix identifies the role.
        other: for any other role, the markers before the role name, after the role name and after the turn.
        learned: the roles whose text contributes to the loss.
        learn_ending: whether the suffix of such a turn also contributes to the loss.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_ROLE_MARKERS.copy
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned: tuple[str, ...] = ("assistant",)
    learn_ending: bool = False

    def markers(self) -> list[str]:
        """Return the template's distinct, non-empty markers."""
        return list(
            dict.fromkeys(
                filter(None, [self.start, *chain(*self.roles.values()), *self.other])
            )
        )


class ChatFormat:
    """A chat template paired with a byte-level BPE tokenizer, in which each marker is a single special token.

    Special tokens of either the template or the tokenizer are escaped in turn text by inserting a backslash after their
    first character, even if there are backslashes there already. This prevents a text from ending its turn or injecting
    another one. All other characters are unchanged.
    """

    def __init__(
        self, tokenizer_file: str, template: ChatTemplate = ChatTemplate()
    ) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        if not is_plain_byte_level_bpe(self._definition):
            raise ValueError(
                "the tokenizer must be a plain byte-level BPE, whose tokens spell a text exactly"
            )
        self.template = template
        self._control_ids = {
            marker: self.tokenizer.token_to_id(marker) for marker in template.markers()
        }
        self._tokens = _build_token_bytes_table(self.tokenizer)
        self._token_bytes = np.diff(get_text_buffers(self._tokens)[0])

        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        self._role_ended_by = {
            suffix: role for role, (_, suffix) in template.roles.items()
        }
        reserved_chars = {"\\", *(token[0] for token in special_tokens)}
        if any(
            len(token) < 2 or reserved_chars & set(token[1:])
            for token in special_tokens
        ):
            raise ValueError(
                "control strings must not be able to overlap, and must hold no backslash"
            )
        if len({*self._role_ended_by, template.other[2]} - {""}) <= len(template.roles):
            raise ValueError("every role needs an ending of its own")

        token_patterns = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in token_patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in token_patterns)
        )
        self._marker = re.compile(
            f"({'|'.join(map(re.escape, sorted(template.markers(), key=len, reverse=True)))})"
        )

    def __getstate__(self) -> dict:
        """Exclude the tokenizer from pickling: it is slow to load, and tasks use the precomputed lookup tables."""
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The base tokenizer with the markers added as special tokens. A model trained on these ids must use it."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in self.template.markers()]
        )
        return tokenizer

    def escape(self, text: str) -> str:
        """Escape all special tokens in the text."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turns: Iterable[Turn], begins: bool = True) -> RenderedText:
        """Render (role, text) turns as a single string, and return it with its loss spans."""
        template = self.template
        segments = [template.start if begins else ""]
        spans = []
        byte_length = len(segments[0].encode())
        for role, text in turns:
            (prefix, suffix), content = template.roles.get(role) or self._naming(
                role
            ), self.escape(text)
            start = byte_length + len(prefix.encode())
            content_end = start + len(content.encode())
            byte_length = content_end + len(suffix.encode())
            end = byte_length if template.learn_ending else content_end
            if role in template.learned and start < end:
                spans.append((start, end))
            segments += prefix, content, suffix
        return "".join(segments), np.array(spans, np.int64).reshape(-1, 2)

    def encode(
        self, rendered: Sequence[RenderedText]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize one or more rendered texts, returning per-text offsets, flattened token ids and the loss mask."""
        offsets, token_ids = self._token_ids([text for text, _ in rendered])
        byte_offsets = lengths_to_offsets(self._token_bytes[token_ids])
        spans = np.concatenate(
            [spans + byte_offsets[offsets[i]] for i, (_, spans) in enumerate(rendered)]
        )
        # A token overlaps a span if more spans start before its end than have ended by its start.
        n_started = np.searchsorted(spans[:, 0], byte_offsets[1:], "left")
        n_ended = np.searchsorted(spans[:, 1], byte_offsets[:-1], "right")
        return offsets, token_ids, n_started > n_ended

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text back into its turns."""
        segments, turns = self._marker.split(text), []
        for i in range(1, len(segments), 2):
            if segments[i] == self.template.other[2]:
                turns.append(
                    (self.unescape(segments[i - 3]), self.unescape(segments[i - 1]))
                )
            elif segments[i] in self._role_ended_by:
                turns.append(
                    (self._role_ended_by[segments[i]], self.unescape(segments[i - 1]))
                )
        return turns

    def learned_texts(
        self, token_ids: np.ndarray, loss_mask: np.ndarray
    ) -> Sequence[str]:
        """Decode and unescape each run of consecutive tokens selected by the loss mask."""
        byte_offsets, data = get_text_buffers(self._tokens.take(token_ids[loss_mask]))
        run_offsets = find_run_offsets(loss_mask)
        boundaries = byte_offsets[
            lengths_to_offsets(np.diff(run_offsets)[loss_mask[run_offsets[:-1]]])
        ].tolist()
        return [
            self.unescape(data[start:end].tobytes().decode(errors="replace"))
            for start, end in pairwise(boundaries)
        ]

    def _naming(self, role: str) -> tuple[str, str]:
        role_prefix, role_suffix, turn_suffix = self.template.other
        return role_prefix + self.escape(role) + role_suffix, turn_suffix

    def _token_ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and ids matching the tokenizer's output, running BPE only once per distinct word per task."""
        segments_by_text = [self._marker.split(text) for text in texts]
        plain_offsets, token_ids = self._encoder.encode(
            pa.array(
                chain(*(segments[::2] for segments in segments_by_text)),
                pa.large_string(),
            )
        )
        # Every plain-text segment is followed by a marker, except for the last segment of each text.
        segment_offsets = lengths_to_offsets(
            np.array([len(segments) // 2 + 1 for segments in segments_by_text])
        )
        marker_ids = [
            self._control_ids[marker]
            for segments in segments_by_text
            for marker in segments[1::2]
        ]
        token_ids = np.insert(
            token_ids.astype(np.int32),
            np.delete(plain_offsets, segment_offsets),
            marker_ids,
        )
        return (
            plain_offsets[segment_offsets]
            + segment_offsets
            - np.arange(len(segment_offsets)),
            token_ids,
        )

    @cached_property
    def _encoder(self) -> TokenEncoder:
        return TokenEncoder(self._definition, by_pieces=True)


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to raw bytes. Regular vocabulary tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    bytes_by_id = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    for token, token_id in vocabulary.items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(_NON_PRINTABLE_BYTES).encode(
                "latin-1"
            )
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )
