"""Load byte-level BPE vocabularies from the JSON format of the `tokenizers` library."""

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from loglens.llm.pair_index import MergeTable
from loglens.llm.ragged import Ragged

# Default byte-level pre-tokenization regex, used unless the tokenizer file specifies a pattern.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# Code points that behave identically in all Unicode versions in use: Latin, Greek and Cyrillic;
# punctuation; the euro sign; kana; the original Han ideographs; Hangul syllables.
STABLE_UNICODE_RANGES = (
    (0x0000, 0x0233),
    (0x0250, 0x052F),
    (0x2000, 0x2064),
    (0x20AC, 0x20AC),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACELESS_SPLIT = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPACELESS_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL_SPLIT = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte map used by tokenizer files.

    Printable Latin-1 bytes other than space represent themselves; the rest start at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }


_BYTE_DECODER = _build_byte_decoder()
_TO_LATIN_1 = str.maketrans(_BYTE_DECODER)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def _get_component_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer config."""
    return (
        []
        if component is None
        else component.get("normalizers")
        or component.get("pretokenizers")
        or [component]
    )


def _stable_char_ranges(char_class: str) -> str:
    """Return regex ranges for the stable code points in a character class such as `\\p{L}`."""
    spans = (
        "".join(map(chr, range(low, high + 1))) for low, high in STABLE_UNICODE_RANGES
    )
    runs = (run for span in spans for run in regex.findall(f"(?s){char_class}+", span))
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)


class PreTokenizer:
    """Normalizes text and splits it into words, the units within which BPE merges apply.

    The tokenizer file's normalizer and pre-tokenizer define the output. For the two common
    configurations, text within `STABLE_UNICODE_RANGES` takes a single-regex fast path that
    produces the same words many times faster.
    """

    def __init__(self, config: dict, special_tokens: list[str]):
        empty_model = {**config["model"], "vocab": {}, "merges": []}
        self._tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": empty_model})
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._settled = re.compile(f"[{_stable_char_ranges('.')}]*")
        pipeline = (
            _get_component_steps(config["normalizer"]),
            _get_component_steps(config["pre_tokenizer"]),
        )
        self._lowercases = pipeline == (_LOWERCASE_NORMALIZERS, _SPACELESS_SPLIT)
        self._word = None
        if self._lowercases or pipeline == ([], _BYTE_LEVEL_SPLIT):
            # Consume the discarded leading space to avoid a failed match before every word.
            pattern = (
                f" ?({_SPACELESS_PATTERN})" if self._lowercases else _BYTE_LEVEL_PATTERN
            )
            for char_class in (r"\s", r"\p{L}", r"\p{N}"):
                pattern = pattern.replace(char_class, _stable_char_ranges(char_class))
            self._word = re.compile(pattern)

    def split_at_special_tokens(self, text: str) -> list[str]:
        """Split into ordinary text at even indices and special tokens at odd indices."""
        return self._special.split(text)

    def words(self, text: str) -> list[str] | list[bytes]:
        """Split text without special tokens into words, returned as strings or UTF-8 bytes."""
        if self._word and self._settled.fullmatch(text):
            if not self._lowercases:
                return self._word.findall(text)
            if unicodedata.is_normalized("NFC", text):
                # Unlike `str.lower`, the tokenizer's normalizer does not special-case final sigma.
                return self._word.findall(text.replace("Σ", "σ").lower())
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(token) for token, _ in pre_tokens]


@dataclass(frozen=True)
class Vocabulary:
    """The state a task needs to encode and decode: a few megabytes, regardless of corpus size."""

    splitter: PreTokenizer
    merges: MergeTable
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    token_bytes: Ragged


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = any(
        step["type"] == "ByteLevel"
        for step in _get_component_steps(config["pre_tokenizer"])
    )
    if model["type"] != "BPE" or not is_byte_level:
        raise ValueError("Only byte-level BPE vocabularies are supported")
    unsupported = [
        n
        for n in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(n)
    ]
    unsupported += [
        n
        for t in added_tokens
        for n in ("single_word", "lstrip", "rstrip", "normalized")
        if t[n]
    ]
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file on the driver, ignoring its truncation and padding settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_options(config)
    model = config["model"]
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
    for token, token_id in vocab.items():
        stem = token.removesuffix(word_suffix)
        token_bytes[token_id] = _token_to_bytes(stem) + (b"" if stem == token else b" ")
    for content, token_id in special_ids.items():
        token_bytes[token_id] = content.encode()

    alphabet = sorted(_BYTE_DECODER, key=_BYTE_DECODER.get)
    return Vocabulary(
        splitter=PreTokenizer(config, list(special_ids)),
        merges=MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ),
        byte_ids=np.array([vocab[symbol] for symbol in alphabet], np.int32),
        last_byte_ids=np.array(
            [vocab[symbol + word_suffix] for symbol in alphabet], np.int32
        ),
        special_ids=special_ids,
        token_bytes=Ragged.of_bytes(pa.array(token_bytes, pa.binary())),
    )
