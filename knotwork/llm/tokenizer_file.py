"""Read the JSON file of a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

# Model and added-token options that make a word's token ids depend on more than the BPE merges.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# A token matching this pattern never spans text chunks and never occurs inside a plain word.
_ADDED_TOKEN_PATTERN = re.compile(r"[<\[][^\s.,]*")


def read_tokenizer(path: str) -> str:
    """Return the tokenizer's JSON with truncation and padding disabled.

    Raises ValueError if the tokenizer cannot be applied word by word with exact results.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS)),
        "a token for every byte": all(
            byte in model["vocab"] for byte in ByteLevel.alphabet()
        ),
        "no normalizer": spec["normalizer"] is None,
        "the byte-level split pattern without a prefix space": (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        ),
        "added tokens of the form <|name|> without options": all(
            _ADDED_TOKEN_PATTERN.fullmatch(token["content"])
            and not any(map(token.get, _TOKEN_OPTIONS))
            for token in spec["added_tokens"]
        ),
    }
    unmet = [requirement for requirement, is_met in requirements.items() if not is_met]
    if unmet:
        raise ValueError(f"The tokenizer {path} must have {'; '.join(unmet)}.")
    return json.dumps({**spec, "truncation": None, "padding": None})
