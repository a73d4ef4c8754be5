"""Load a byte-level BPE vocabulary from a tokenizer JSON file into arrays."""

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from cellwave.errors import InputError

# The built-in pattern of the ByteLevel pre-tokenizer, applied when use_regex is enabled.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters up to U+024F have the same case and category in all Unicode versions.
_VERSION_DEPENDENT_PATTERN = re.compile(r"[^\x00-\u024f]")

WordSplitter = Callable[[str], list[bytes | str]]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables for byte-level BPE encoding and decoding.

    Merges are stored as sorted ``pair_keys`` with their ``ranks``, and ``merged_ids`` maps each
    rank to the resulting token id. ``byte_ids`` maps a byte within a word to its token id, and
    ``last_byte_ids`` does the same for a word's final byte. Decoding joins the ``spellings`` of
    the ids with ``separator``.
    """

    pair_keys: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array
    separator: bytes
    text_steps: dict


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, raising ``InputError`` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    _require_plain_bpe(config)
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    left, right, merged = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs]).T
    rank_by_id = np.full(max(ids.values()) + 1, -1)
    rank_by_id[merged] = np.arange(len(pairs))
    # Merges must not depend on later merges, or merging all occurrences of a pair at once would
    # differ from merging them sequentially.
    if (np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(pairs))).any():
        raise InputError("a merge uses a token that a later merge makes")

    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    alphabet = _build_byte_alphabet()
    char_to_byte = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
    token_bytes = {
        token_id: token.encode() for token, token_id in (ids | special_ids).items()
    }
    if config["decoder"]:
        for token in ids.keys() - special_ids.keys():
            token_bytes[ids[token]] = token.translate(char_to_byte).encode("latin-1")
    keys = pair_keys(left, right)
    ranks = np.argsort(keys).astype(np.int32)
    return Vocabulary(
        pair_keys=keys[ranks],
        ranks=ranks,
        merged_ids=merged.astype(np.int32),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        last_byte_ids=np.array([ids[char + suffix] for char in alphabet], np.int32),
        special_ids=special_ids,
        spellings=pa.array(
            map(token_bytes.get, range(max(token_bytes) + 1)), pa.binary()
        ),
        separator=b"" if config["decoder"] else b" ",
        text_steps={name: config[name] for name in ("normalizer", "pre_tokenizer")},
    )


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a sortable 64-bit key."""
    return (left.astype(np.int64) << 32) | right


def make_word_splitter(vocabulary: Vocabulary) -> WordSplitter:
    """Return a function that splits text into normalized words (bytes) and special tokens (str).

    Latin text takes a regex fast path. Other text falls back to the tokenizers package, which is
    several times slower but has the exact Unicode tables that the vocabulary expects.
    """
    steps = vocabulary.text_steps
    normalizers = [
        _get_normalizer(step) for step in _flatten_steps(steps["normalizer"])
    ]
    pattern = _flatten_steps(steps["pre_tokenizer"])[0].get(
        "pattern", {"Regex": _BYTE_LEVEL_WORD_PATTERN}
    )
    find_words = regex.compile(pattern["Regex"]).findall
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    fallback_tokenizer = Tokenizer.from_str(json.dumps(steps | {"model": empty_model}))
    char_to_byte = str.maketrans(
        _build_byte_alphabet(), bytes(range(256)).decode("latin-1")
    )
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )

    def pre_tokenize(text: str) -> list[bytes]:
        if not text.isascii() and _VERSION_DEPENDENT_PATTERN.search(text):
            text = (
                fallback_tokenizer.normalizer.normalize_str(text)
                if normalizers
                else text
            )
            words = fallback_tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [word.translate(char_to_byte).encode("latin-1") for word, _ in words]
        for normalize in normalizers:
            text = normalize(text)
        return [word.encode() for word in find_words(text)]

    def split_words(text: str) -> list[bytes | str]:
        prefix, *rest = special_pattern.split(text)
        words = pre_tokenize(prefix)
        for i in range(0, len(rest), 2):
            words += [rest[i], *pre_tokenize(rest[i + 1])]
        return words

    return split_words


def _build_byte_alphabet() -> str:
    """Return the character for each byte: itself if visible, else a placeholder above Latin-1."""
    placeholders = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(placeholders) for c in latin1_chars
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def _get_normalizer(step: dict) -> Callable[[str], str] | None:
    """Return a function that applies a normalizer step to Latin text, or None if unsupported."""
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"[\t-\r \x85\xa0]+").sub, " ")
    return None


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"])
    match pre_tokenizers:
        case [{"type": "ByteLevel", "use_regex": True}] | [
            {
                "type": "Split",
                "pattern": {"Regex": _},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            pre_tokenizer_supported = not pre_tokenizers[-1]["add_prefix_space"]
        case _:
            pre_tokenizer_supported = False
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(map(_get_normalizer, _flatten_steps(config["normalizer"]))),
        "pre-tokenizer": pre_tokenizer_supported,
        "decoder": not config["decoder"] or config["decoder"]["type"] == "ByteLevel",
        "added tokens": not any(
            " " in token["content"] or any(map(token.get, token_options))
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise InputError(
            f"the tokenizer is not plain byte-level BPE: see its {', '.join(unsupported)}"
        )
