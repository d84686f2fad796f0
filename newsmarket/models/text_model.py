"""Pluggable three-class text models run in Arrow batches.

A text model turns a list of texts into logits and declares its label order.
:func:`score_texts_with_model` runs it with ``mapInPandas``: each Python
worker loads the model once, texts are cut to ``max_tokens`` tokens and
scored in batches, and a batch that raises marks each of its rows with the
error instead of failing the job.

Two models are provided: :class:`LexiconTextModel`, a NumPy version of the
word-list stand-in (for pipelines and tests without model files), and
:class:`OnnxTextModel`, which loads an exported classifier with ``onnxruntime``
and a ``tokenizers`` tokenizer from a folder after checking its files.
"""

from __future__ import annotations

import json
import os
import re
from typing import Iterator, Sequence

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from newsmarket.functions.scoring import LABEL_ORDER, NEGATIVE_WORDS, POSITIVE_WORDS, validate_labels

_TOKEN = re.compile(r"[a-z]+")


class LexiconTextModel:
    """Word-list logits over the first ``max_tokens`` tokens of each text."""

    labels: tuple[str, ...] = LABEL_ORDER

    def __init__(self, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS, weight: float = 50.0):
        self.positive = frozenset(positive)
        self.negative = frozenset(negative)
        self.weight = weight

    def logits(self, texts: Sequence[str], max_tokens: int) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for r, text in enumerate(texts):
            toks = _TOKEN.findall(text.lower())[:max_tokens]
            n = len(toks)
            if n:
                out[r, 0] = self.weight * sum(t in self.negative for t in toks) / n
                out[r, 2] = self.weight * sum(t in self.positive for t in toks) / n
            out[r, 1] = 1.0
        return out


class OnnxTextModel:
    """An exported sequence classifier: ``model.onnx``, ``tokenizer.json`` and ``labels.json``."""

    REQUIRED = ("model.onnx", "tokenizer.json", "labels.json")

    def __init__(self, model_dir: str):
        missing = [f for f in self.REQUIRED if not os.path.exists(os.path.join(model_dir, f))]
        if missing:
            raise FileNotFoundError(f"model folder {model_dir} lacks {', '.join(missing)}")
        import onnxruntime
        from tokenizers import Tokenizer

        with open(os.path.join(model_dir, "labels.json")) as fh:
            self.labels = validate_labels(json.load(fh))
        self.tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
        self.session = onnxruntime.InferenceSession(os.path.join(model_dir, "model.onnx"))
        self.input_names = [i.name for i in self.session.get_inputs()]

    def logits(self, texts: Sequence[str], max_tokens: int) -> np.ndarray:
        self.tokenizer.enable_truncation(max_tokens)
        self.tokenizer.enable_padding()
        enc = self.tokenizer.encode_batch(list(texts))
        feeds = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                 "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
        if "token_type_ids" in self.input_names:
            feeds["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
        return np.asarray(self.session.run(None, {k: v for k, v in feeds.items() if k in self.input_names})[0])


SCORED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("text_column", T.StringType()),
    T.StructField("negative", T.DoubleType()), T.StructField("neutral", T.DoubleType()),
    T.StructField("positive", T.DoubleType()), T.StructField("sentiment", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("error", T.StringType()),
])

_MODELS: dict = {}


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _label(neg, pos, t=0.5):
    if pos > t and pos > neg:
        return "positive"
    if neg > t and neg > pos:
        return "negative"
    return "neutral"


def score_texts_with_model(texts: DataFrame, model_factory, batch: int = 64, max_tokens: int = 512) -> DataFrame:
    """Score ``(row_id, text_column, text)`` rows with a text model, ``batch`` texts at a time.

    ``model_factory`` is called once per Python worker; its result must
    declare ``labels`` covering negative, neutral and positive.  Null texts
    get null scores and no error.
    """
    key = uuid.uuid4().hex  # one model per worker for each call

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _MODELS.get(key)
        if model is None:
            model = model_factory()
            validate_labels(model.labels)
            _MODELS[key] = model
        order = [model.labels.index(n) for n in ("negative", "neutral", "positive")]
        for pdf in batches:
            n = len(pdf)
            probs = np.full((n, 3), np.nan)
            errors = np.full(n, None, dtype=object)
            present = pdf["text"].notna().to_numpy()
            idx = np.flatnonzero(present)
            for s in range(0, len(idx), batch):
                part = idx[s:s + batch]
                try:
                    logits = np.asarray(model.logits([pdf["text"].iat[i] for i in part], max_tokens), dtype=float)
                    probs[part] = _softmax(logits)[:, order]
                except Exception as exc:
                    errors[part] = f"{type(exc).__name__}: {exc}"[:500]
            out = pd.DataFrame({
                "row_id": pdf["row_id"].to_numpy(), "text_column": pdf["text_column"].to_numpy(),
                "negative": probs[:, 0], "neutral": probs[:, 1], "positive": probs[:, 2],
            })
            ok = ~np.isnan(probs[:, 0])
            out["sentiment"] = [(_label(a, b) if k else None) for a, b, k in zip(probs[:, 0], probs[:, 2], ok)]
            out["score"] = np.where(ok, probs[:, 2] - probs[:, 0], np.nan)
            out["error"] = errors
            for c in ("negative", "neutral", "positive", "score"):
                out[c] = out[c].astype("float64").where(ok, None)
            yield out

    return texts.select("row_id", "text_column", "text").mapInPandas(run, SCORED_SCHEMA)
