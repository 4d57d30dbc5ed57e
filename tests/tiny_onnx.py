"""Build a minimal ONNX token classifier for tests, consisting of a single table lookup."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

TAGS = ["O", "B-PER", "I-PER", "B-LOC", "B-MISC"]
LOGIT = 5.0
CONFIDENCE = float(np.exp(LOGIT) / (np.exp(LOGIT) + len(TAGS) - 1))

_FLOAT, _INT64 = 1, 7


def write_model(model_dir: Path, token_to_tag: dict[str, str]) -> None:
    """Write the tokenizer, config and ONNX model that assign each WordPiece token a fixed tag."""
    token_to_tag = {"[UNK]": "O", **token_to_tag}
    vocabulary = {token: token_id for token_id, token in enumerate(token_to_tag)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(TAGS))})
    )

    logits = (
        LOGIT
        * np.eye(len(TAGS), dtype="<f4")[list(map(TAGS.index, token_to_tag.values()))]
    )
    dims = [(1, size) for size in logits.shape]
    initializer = [*dims, (2, _FLOAT), (8, "table"), (9, logits.tobytes())]
    node = [(1, "table"), (1, "input_ids"), (2, "logits"), (4, "Gather")]
    graph = [
        (1, node),
        (2, "tagger"),
        (5, initializer),
        (11, [(1, "input_ids"), (2, [(1, [(1, _INT64)])])]),
        (12, [(1, "logits"), (2, [(1, [(1, _FLOAT)])])]),
    ]
    (model_dir / "model.onnx").write_bytes(
        _encode_message([(1, 8), (8, [(2, 13)]), (7, graph)])
    )


def _encode_message(fields: list[tuple]) -> bytes:
    """Serialize (field number, value) pairs as protobuf. List values become nested messages."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            continue
        payload = _encode_message(value) if isinstance(value, list) else value
        payload = payload.encode() if isinstance(payload, str) else payload
        encoded += (
            _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(payload))
            + payload
        )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value >> 7)
    )
