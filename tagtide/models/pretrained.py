"""Sentiment scoring with a pretrained neural sentence classifier."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, when
from pyspark.sql.types import IntegerType

from tagtide.operators.sentiment import CLASSES

# Takes an array of sentences and returns an array of their classes.
Predict = Callable[[np.ndarray], np.ndarray]

MAX_BROADCAST_BYTES = 2**29


class PretrainedScorer:
    """Scores batch and streaming DataFrames in Arrow batches. ``load`` runs once per Python worker."""

    def __init__(self, load: Callable[[], Predict], batch_size: int = 1024):
        def make_predict_fn() -> Predict:
            # Wrap in a one-argument function: Spark counts parameters, which fails for a model that takes ``*args``.
            predict = load()
            return lambda sentences: predict(sentences)

        self._predict = predict_batch_udf(
            make_predict_fn, return_type=IntegerType(), batch_size=batch_size
        )

    def score(self, df: DataFrame) -> DataFrame:
        predicted = self._predict(coalesce("sentence", lit("")))
        return df.withColumn("score", when(isnotnull("sentence"), predicted))


def load_onnx_scorer(spark: SparkSession, folder: str) -> PretrainedScorer:
    """An :func:`onnx_scorer` from a folder with ``model.onnx`` and ``tokenizer.json``."""

    def read_bytes(filename: str) -> bytes:
        file_df = spark.read.format("binaryFile").load(f"{folder}/{filename}")
        _check_broadcast_size(file_df.select("length").first().length)
        return bytes(file_df.first().content)

    return onnx_scorer(spark, read_bytes("model.onnx"), read_bytes("tokenizer.json"))


def onnx_scorer(
    spark: SparkSession,
    network: bytes,
    tokenizer_json: bytes,
    max_tokens: int = 512,
    inference_batch: int = 64,
) -> PretrainedScorer:
    """Build a scorer that runs an ONNX model on the output of a ``tokenizers`` tokenizer.

    The model takes ``input_ids`` and, if it declares them, ``attention_mask`` and ``token_type_ids``,
    and returns five logits per sentence. A sentence longer than ``max_tokens`` is split into chunks
    rather than truncated, and the logits are weighted by chunk length.
    """
    _check_broadcast_size(len(network) + len(tokenizer_json))
    broadcast_files = spark.sparkContext.broadcast(
        {"network": network, "tokenizer": tokenizer_json}
    )
    n_classes = len(CLASSES)

    def load_model() -> Predict:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(broadcast_files.value["network"], options)
        input_names = [model_input.name for model_input in model.get_inputs()]
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        tokenizer = Tokenizer.from_buffer(broadcast_files.value["tokenizer"])
        pad_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)

        def compute_logits(chunks: tuple) -> np.ndarray:
            padded_length = max(1, *map(len, chunks))
            for chunk in chunks:
                chunk.pad(padded_length, pad_id=pad_id)
            input_feed = {
                name: np.array(
                    [getattr(chunk, encoding_attrs[name]) for chunk in chunks], np.int64
                )
                for name in input_names
            }
            logits = model.run(None, input_feed)[0]
            if logits.shape != (len(chunks), n_classes):
                raise ValueError(
                    f"Expected {n_classes} logits per sentence, got the shape {logits.shape}"
                )
            return logits

        def predict(sentences: np.ndarray) -> np.ndarray:
            encodings = [tokenizer.encode(sentence) for sentence in sentences]
            indexed_chunks = [
                (max(len(chunk), 1), row_index, chunk)
                for row_index, encoding in enumerate(encodings)
                for chunk in (encoding, *encoding.overflowing)
            ]
            # Batch chunks of similar length together to minimize padding.
            indexed_chunks.sort(key=lambda item: item[0])
            logit_sums = np.zeros((len(sentences), n_classes))
            for start in range(0, len(indexed_chunks), inference_batch):
                lengths, row_indices, chunks = zip(
                    *indexed_chunks[start : start + inference_batch]
                )
                np.add.at(
                    logit_sums,
                    list(row_indices),
                    compute_logits(chunks) * np.array(lengths)[:, None],
                )
            return logit_sums.argmax(axis=1).astype(np.int32)

        return predict

    return PretrainedScorer(load_model)


def _check_broadcast_size(n_bytes: int) -> None:
    if n_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"A model of {n_bytes} bytes is too large to broadcast. Ship it with --files or in the"
            " executor image, and give PretrainedScorer a function that loads it from there."
        )
