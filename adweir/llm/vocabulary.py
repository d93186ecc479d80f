"""Loaders for public tokenizer vocabularies, which are small enough to ship with the job."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
from sentencepiece import SentencePieceProcessor

from adweir.errors import ConfigError


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return Path(directory) / filename


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the non-special tokens of a byte-level BPE and their ranks, which are also their ids.

    Files ending in .json are parsed in `tokenizers` format, and all others in `tiktoken` format.
    """
    content = Path(path).read_bytes()
    if Path(path).suffix == ".json":
        return _extract_ranks(json.loads(content))
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _extract_ranks(config: dict) -> dict[bytes, int]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ConfigError("the tokenizer is not a plain byte-level one")
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        raise ConfigError("the tokenizer's ids are not in the order of its merges")
    # Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    visible_bytes = [byte for byte in range(ord("!"), 256) if chr(byte).isprintable()]
    remapped_bytes = sorted(set(range(256)).difference(visible_bytes))
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256)) | dict(
        zip(visible_bytes, visible_bytes)
    )
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class PieceVocabulary(NamedTuple):
    """Subword pieces as bytes, with their log-probabilities. A space marks the start of a word.

    Every single byte is a piece, so any word can be segmented.
    """

    spellings: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def of(cls, log_probs: dict[bytes, float]) -> Self:
        """Build a vocabulary, giving missing single bytes the lowest value in `log_probs`."""
        min_log_prob = min(log_probs.values())
        with_byte_fallback = {
            bytes([byte]): min_log_prob for byte in range(256)
        } | log_probs
        return cls(
            list(with_byte_fallback), np.array(list(with_byte_fallback.values()))
        )

    @classmethod
    def read(cls, path: Path | str) -> Self:
        """Load the vocabulary from a SentencePiece model.

        Unigram models provide log-probabilities. BPE models provide only ranks, so their
        probabilities are derived from the ranks using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            weights = 1 / (np.array(ids) + 1)
            scores = np.log(weights / weights.sum())
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, scores)))
