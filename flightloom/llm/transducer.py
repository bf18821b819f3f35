"""Streaming byte-level BPE encoder and decoder that emit output as soon as it is final.

The end of a word can change earlier tokens, but only as far back as a chain of merges can propagate. That
distance is a property of the merge list, its *sufficient lookahead* (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Tokens that end at least that far before the last byte read are
final, so both encoding and decoding need only a bounded buffer.
"""

import codecs
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from flightloom.llm.arrays import flatten_bytes, runs

# Pre-tokenization pattern: splits text into independently merged pieces. L is letters, N numbers, S whitespace.
PIECE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to themselves in a vocabulary file. All other bytes map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHARACTERS_PER_CHUNK = 4096
_NO_MERGE = sys.maxsize
# Code points are scanned in pages of this size. The surrogate page contains no characters and is skipped.
_PAGE, _SURROGATES = 0x800, 0xD800


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes of an incomplete piece may be retokenized as more input arrives.

    Track the boundary between finalized tokens and the rest as merges are applied in order. A merge
    moves it left by one token, and only if the merge's right token can directly follow the boundary.
    """
    lookaheads: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        lookaheads[left] = lookaheads[left + right] = max(
            lookaheads[left], lookaheads[right] + len(left)
        )
    return max(lookaheads.values(), default=0)


class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a byte-level BPE tokenizer file."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(non_printable, 256))

        def token_to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        model = config["model"]
        token_to_id = {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merges = [
            tuple(map(token_to_bytes, pair.split() if isinstance(pair, str) else pair))
            for pair in model["merges"]
        ]
        _validate_merge_order(merges)
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [token_to_id[left + right] for left, right in merges]

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.piece_pattern = re.compile(PIECE_PATTERN.format_map(_character_classes()))
        # A piece is final once enough characters follow it to rule out a partial special token or contraction.
        self.holdback = max(map(len, self.special_ids), default=0) + 3

        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        # A trailing empty token is the sentinel for unknown ids.
        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
        ]
        self._token_array = pa.array(self.tokens, pa.large_binary())

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short byte string by repeatedly applying the lowest-ranked merge, leftmost first."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        ids = [self._byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            ids[index] = token_id = merged_ids[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token_id), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token_id, ids[index + 1]), _NO_MERGE)
        return ids

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to their concatenated bytes."""
        clamped_ids = np.minimum(
            np.asarray(ids).astype(np.uint32, copy=False), len(self.tokens) - 1
        )
        return flatten_bytes(self._token_array.take(clamped_ids))[0].tobytes()


class StreamEncoder:
    """Incremental encoder for text arriving in chunks of any size. It can be reused after `finish`."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes not yet emitted as tokens."""
        return len(self._unsplit) + len(self._unmerged)

    def feed(self, text: str) -> Iterator[int]:
        """Consume `text` and yield the token ids that further input cannot change."""
        for start in range(0, len(text), CHARACTERS_PER_CHUNK):
            yield from self._advance(
                self._unsplit + text[start : start + CHARACTERS_PER_CHUNK]
            )

    def finish(self, text: str = "") -> list[int]:
        """Consume the final chunk, flush the buffers and return the remaining token ids."""
        ids = []
        if len(text) > CHARACTERS_PER_CHUNK:
            ids, text = list(self.feed(text)), ""
        self._unsplit, text = "", self._unsplit + text
        return ids + self._closed_text(text)

    def _advance(self, text: str) -> list[int]:
        vocabulary = self._vocabulary
        safe_end = len(text) - vocabulary.holdback
        special_matches = vocabulary.special_pattern.finditer(text)
        consumed = max(
            (match.end() for match in special_matches if match.start() <= safe_end + 3),
            default=0,
        )
        ids = self._closed_text(text[:consumed])
        for piece in vocabulary.piece_pattern.finditer(text, consumed):
            if piece.end() > safe_end:
                break
            ids += self._closed_piece(piece.group().encode())
            consumed = piece.end()
        # Keep enough of a long incomplete piece buffered for the pattern to resume in the same character class.
        if consumed < safe_end - 2:
            ids += self._open_piece(text[consumed : safe_end - 2].encode())
            consumed = safe_end - 2
        self._unsplit = text[consumed:]
        return ids

    def _closed_text(self, text: str) -> list[int]:
        vocabulary, ids = self._vocabulary, []
        for part in vocabulary.special_pattern.split(text):
            if part in vocabulary.special_ids:
                ids.append(vocabulary.special_ids[part])
            else:
                for piece in vocabulary.piece_pattern.findall(part):
                    ids += self._closed_piece(piece.encode())
        return ids

    def _closed_piece(self, data: bytes) -> list[int]:
        ids = []
        if len(data) > self._vocabulary.lookahead:
            ids, data = self._open_piece(data), b""
        self._unmerged, data = b"", self._unmerged + data
        return ids + self._vocabulary.merge(data)

    def _open_piece(self, data: bytes) -> list[int]:
        """Encode more of a piece with a sliding window, returning only tokens followed by the full lookahead."""
        vocabulary, ids = self._vocabulary, []
        stride = 2 * vocabulary.lookahead + 1
        for start in range(0, len(data), stride):
            window = self._unmerged + data[start : start + stride]
            consumed = 0
            for token_id in vocabulary.merge(window):
                end = consumed + len(vocabulary.tokens[token_id])
                if end > len(window) - vocabulary.lookahead:
                    break
                ids.append(token_id)
                consumed = end
            self._unmerged = window[consumed:]
        return ids


class StreamDecoder:
    """Incremental token decoder. It buffers only an incomplete UTF-8 character, at most three bytes.

    Invalid bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.unfinished = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode `ids` and return the characters they complete."""
        data = self.unfinished + self._vocabulary.spell(ids)
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any incomplete trailing character as U+FFFD and reset the decoder for reuse."""
        self.unfinished, remaining = b"", self.unfinished
        return remaining.decode(errors="replace")


def _character_classes() -> dict[str, str]:
    """Build the `PIECE_PATTERN` character classes with `tokenizers`, whose Unicode version differs from Python's."""
    page_starts = [
        start for start in range(0, sys.maxunicode, _PAGE) if start != _SURROGATES
    ]
    pages = ["".join(map(chr, range(start, start + _PAGE))) for start in page_starts]
    classes = {}
    for name, pattern in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items():
        chars = "".join(
            map(normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str, pages)
        )
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        ranges = zip(*runs(code_points - np.arange(len(code_points))), strict=True)
        classes[name] = "".join(
            f"{chars[start]}-{chars[start + length - 1]}" for start, length in ranges
        )
    return classes


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [model.get(option) for option in model_options]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer or further options, can be streamed"
        )


def _validate_merge_order(merges: Sequence[tuple[bytes, bytes]]) -> None:
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order, so no lookahead is known"
            )
        known_tokens.add(left + right)
