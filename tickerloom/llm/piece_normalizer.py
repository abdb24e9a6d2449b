"""SentencePiece normalisation with an offset mapping from normalised bytes to source bytes."""

from collections.abc import Iterator

import numpy as np

from tickerloom.llm.words import concat_ranges

SPACE_MARK = "▁".encode()

# Field numbers of SentencePiece's ModelProto, and of its NormalizerSpec, TrainerSpec and SentencePiece messages.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TREAT_WHITESPACE_AS_SUFFIX = 24
_PIECE_TYPE, _USER_DEFINED = 3, 4
# Protocol Buffers wire types.
_VARINT, _FIXED64, _SIZED, _FIXED32 = 0, 1, 2, 5

_SPACE = ord(" ")


class CharacterMap:
    """A precompiled character map: a double-array trie of source strings, followed by NUL-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) > 0
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the replacement rules from left to right using longest-prefix matching.

        Return the output bytes, the source offset of each, and the source offsets of deleted matches.
        """
        match_lengths, replacement_offsets = self._longest_rules(source)
        out_sizes = np.ones(len(source), np.int64)
        is_replaced = np.zeros(len(source), bool)
        consumed = 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= consumed:
                consumed = start + match_lengths[start]
                out_sizes[start:consumed] = 0
                is_replaced[start] = True
        offsets = replacement_offsets[is_replaced]
        out_sizes[is_replaced] = (
            self._replacement_ends[np.searchsorted(self._replacement_ends, offsets)]
            - offsets
        )
        result = np.repeat(source, out_sizes)
        result[np.repeat(is_replaced, out_sizes)] = self._replacements[
            concat_ranges(offsets, out_sizes[is_replaced])
        ]
        return (
            result,
            np.repeat(_character_starts(source), out_sizes),
            np.flatnonzero(is_replaced & (out_sizes == 0)),
        )

    def _longest_rules(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest match at each byte, using a vectorised trie walk."""
        match_lengths, replacement_offsets = np.zeros((2, len(source)), np.int64)
        starts = np.arange(len(source))
        nodes = np.full(len(source), self._offset[0])
        depth = 0
        while len(starts):
            byte = source[starts + depth]
            nodes = nodes ^ byte
            has_transition = self._label[nodes] == byte
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            nodes ^= self._offset[nodes]
            depth += 1
            match_lengths[starts[is_terminal]] = depth
            replacement_offsets[starts[is_terminal]] = self._value[nodes[is_terminal]]
            has_more = starts + depth < len(source)
            starts, nodes = starts[has_more], nodes[has_more]
        return match_lengths, replacement_offsets


class Normalizer:
    """Applies the normalisation configured in a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        spec = _parse_submessage(model, _NORMALIZER_SPEC)
        self._map = (
            CharacterMap(spec[_CHARACTER_MAP]) if spec.get(_CHARACTER_MAP) else None
        )
        self._adds_prefix = spec.get(_ADD_DUMMY_PREFIX, True)
        self._squeezes = spec.get(_REMOVE_EXTRA_WHITESPACES, True)
        self._space = SPACE_MARK if spec.get(_ESCAPE_WHITESPACES, True) else b" "
        if _parse_submessage(model, _TRAINER_SPEC).get(_TREAT_WHITESPACE_AS_SUFFIX):
            raise ValueError(
                "Models that treat white space as a suffix are not supported."
            )
        if self._map and _has_user_defined_pieces(model):
            raise ValueError(
                "Models with both a character map and user-defined pieces are not supported."
            )

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each output byte's offset in `text`, followed by the end offset."""
        data = np.frombuffer(text, np.uint8)
        data, offsets, deleted_offsets = (
            self._map.apply(data) if self._map else (data, _character_starts(data), [])
        )
        if self._squeezes:
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if self._adds_prefix and text:
            prefix_offset = min([*offsets[:1], *deleted_offsets[:1]], default=0)
            data = np.append(np.uint8(_SPACE), data)
            offsets = np.append(np.int32(prefix_offset), offsets)
        normalised = data.tobytes().replace(b" ", self._space)
        offsets = np.append(
            np.repeat(offsets, np.where(data == _SPACE, len(self._space), 1)),
            np.int32(len(text)),
        )
        end = len(normalised)
        while self._squeezes and normalised.endswith(self._space, 0, end):
            end -= len(self._space)
        return normalised[:end], offsets[: end + 1]


def without_normalisation(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for input that is already normalised.

    Overrides are appended because later fields take precedence in a serialised protobuf message.
    """
    disabled_fields = (
        (_CHARACTER_MAP, _SIZED),
        (_ADD_DUMMY_PREFIX, _VARINT),
        (_REMOVE_EXTRA_WHITESPACES, _VARINT),
    )
    spec = b"".join(
        bytes([number << 3 | wire_type, 0]) for number, wire_type in disabled_fields
    )
    return model + bytes([_NORMALIZER_SPEC << 3 | _SIZED, len(spec)]) + spec


def _character_starts(utf8: np.ndarray) -> np.ndarray:
    """Map each byte to the start offset of its UTF-8 character."""
    return np.maximum.accumulate(
        np.arange(len(utf8), dtype=np.int32) * (utf8 & 0xC0 != 0x80)
    )


def _has_user_defined_pieces(model: bytes) -> bool:
    pieces = (
        dict(_iter_fields(value))
        for number, value in _iter_fields(model)
        if number == _PIECES
    )
    return any(piece.get(_PIECE_TYPE) == _USER_DEFINED for piece in pieces)


def _parse_submessage(model: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _iter_fields(
            b"".join(
                value for number, value in _iter_fields(model) if number == field_number
            )
        )
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        wire_type = tag & 7
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _SIZED
                else ({_FIXED64: 8, _FIXED32: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    end = next(i for i in range(pos, len(message)) if message[i] < 0x80) + 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[pos:end])), end
