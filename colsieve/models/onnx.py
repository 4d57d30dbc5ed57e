"""A pretrained neural NER tagger, exported to ONNX as a token classifier."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
from pyspark import SparkFiles

from colsieve.models.bio import tags_to_spans
from colsieve.models.tagger import NameModel, Span


def onnx_model(model_dir: str, window: int = 512, batch_size: int = 16) -> NameModel:
    """A model from ``model.onnx``, ``tokenizer.json`` and a ``config.json`` with ``id2label``.

    The weights are read by the workers themselves. ``model_dir`` is a path that all of them have
    mounted, or the name of an archive shipped with ``--archives``.
    """
    tagger_factory = partial(OnnxTagger, model_dir, window, batch_size)
    return NameModel("OnnxTagger", tagger_factory, texts_per_task=256)


class OnnxTagger:
    """Tag texts of any length using overlapping sliding windows of ``window`` tokens."""

    def __init__(self, model_dir: str, window: int, batch_size: int):
        import onnxruntime
        from tokenizers import Tokenizer

        model_path = Path(
            model_dir if Path(model_dir).is_absolute() else SparkFiles.get(model_dir)
        )
        id2label = json.loads((model_path / "config.json").read_text())["id2label"]
        self._tags = [id2label[str(label_id)] for label_id in range(len(id2label))]
        self._tokenizer = Tokenizer.from_file(str(model_path / "tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(window, stride=window // 4)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            str(model_path / "model.onnx"), options
        )
        self._batch_size = batch_size

    def __call__(self, texts: list[str]) -> list[list[Span]]:
        # Tag each word by its first subword token, using the window where it is most central.
        predictions, ends = {}, {}
        for text_idx, window, probs in self._classify(texts):
            for i, (word_id, (start, end)) in enumerate(
                zip(window.word_ids, window.offsets)
            ):
                if word_id is None:
                    continue
                key, edge_distance = (text_idx, word_id), min(i, len(window) - i)
                prediction = (-start, edge_distance, probs[i].argmax(), probs[i].max())
                predictions[key] = max(prediction, predictions.get(key, prediction))
                ends[key] = max(end, ends.get(key, end))
        words = (
            (key[0], -negated_start, ends[key], self._tags[tag], float(prob))
            for key, (negated_start, _, tag, prob) in sorted(predictions.items())
        )
        return tags_to_spans(len(texts), words)

    def _classify(self, texts: list[str]) -> Iterator[tuple]:
        """Yield (text index, window, tag probabilities) for every window, batching by length."""
        encoded = enumerate(map(self._tokenizer.encode, texts))
        windows = [
            (i, window)
            for i, encoding in encoded
            for window in (encoding, *encoding.overflowing)
        ]
        windows = sorted(
            (entry for entry in windows if len(entry[1])), key=lambda e: len(e[1])
        )
        for batch in batched(windows, self._batch_size):
            ids = np.zeros((len(batch), len(batch[-1][1])), np.int64)
            mask = np.zeros_like(ids)
            for row, (_, window) in enumerate(batch):
                ids[row, : len(window)], mask[row, : len(window)] = window.ids, 1
            tensors = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(ids),
            }
            inputs = {
                entry.name: tensors[entry.name] for entry in self._session.get_inputs()
            }
            logits = self._session.run(None, inputs)[0]
            exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
            for (text_idx, window), probs in zip(
                batch, exp_logits / exp_logits.sum(axis=-1, keepdims=True)
            ):
                yield text_idx, window, probs
