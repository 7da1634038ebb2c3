"""Load a byte-level BPE tokenizer file into lookup tables for vectorised encoding."""

import functools
import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = 2**30
OTHER, LETTER, NUMBER, SPACE = range(4)


class Vocabulary(NamedTuple):
    token_bytes: pa.Array
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    # Indexed by merge rank: the two input token ids packed into one integer, and the resulting token id.
    merge_pairs: pa.Array
    merged_ids: np.ndarray
    # Indexed by first byte * 256 + second byte: whether the pair occurs inside any token.
    joinable: np.ndarray
    # Indexed by code point: LETTER, NUMBER, SPACE or OTHER.
    character_classes: np.ndarray


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a `tokenizers` JSON file. The tables are serialised with the tasks, so executors don't need the file."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(tokenizer, path)
    vocab = tokenizer["model"]["vocab"]
    alphabet = _byte_alphabet()
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    special_ids = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    id_to_bytes = {idx: content for content, idx in special_ids.items()}
    regular_tokens = {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in vocab.items()
        if idx not in id_to_bytes
    }
    id_to_bytes |= regular_tokens

    joinable = np.zeros(2**16, bool)
    joinable[
        [
            first << 8 | second
            for token in regular_tokens.values()
            for first, second in zip(token, token[1:])
        ]
    ] = True
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    ]
    return Vocabulary(
        token_bytes=pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        ),
        special_ids=special_ids,
        byte_ids=np.array([vocab[character] for character in alphabet]),
        merge_pairs=pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        ),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int64),
        joinable=joinable,
        character_classes=_character_classes(),
    )


def _check_supported(tokenizer: dict, path: str) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type", "BPE"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100 up."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if byte != 0x20 and chr(byte).isprintable() else next(placeholders)
        for byte in range(256)
    ]


@functools.cache
def _character_classes() -> np.ndarray:
    """Classify each code point with the `tokenizers` library, since Python uses a different Unicode version."""
    all_characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for class_id, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_characters
        )
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = class_id
    return classes
