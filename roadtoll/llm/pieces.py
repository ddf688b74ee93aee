"""SentencePiece encoding with subword sampling, and decoding."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    iter_chunk_slices,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from roadtoll.llm.lattice import Vocabulary, sample_pieces
from roadtoll.llm.rows import limit_arrow_batch_size

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_vocabulary(spark: SparkSession, model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a Spark-readable model file, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR."""
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a SentencePiece model, or name its folder in TOKENIZER_DIR."
            )
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as model_file:
            return Vocabulary.from_model(model_file.read())
    return Vocabulary.from_model(
        bytes(spark.read.format("binaryFile").load(model_path).first().content)
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the full text into `piece_ids` using forward filtering and backward sampling.

    Each segmentation is weighted by its probability raised to `alpha`: 0 samples uniformly, and a large value
    selects the most probable one. Sampling depends only on `seed`, the row's `key` and its text, so it is
    deterministic across partitionings and retries; use a different `seed` for each epoch. Also adds `n_pieces`
    and `lossless`, which is true if the ids decode to the exact input. No normalization is applied, and
    out-of-vocabulary characters use byte fallback.

    All rows are preserved, and duplicate rows get identical ids. Null keys are treated like any other key. Null text
    yields null ids and empty text an empty array; both count as lossless. Existing output columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for chunk in iter_chunk_slices(texts):
                yield _encode(
                    texts[chunk],
                    seeds[chunk].to_numpy(),
                    Vocabulary(**broadcast_vocab.value),
                    alpha,
                )

    result = encode_batches(text, F.xxhash64(F.lit(seed), key))
    return docs.withColumns(
        {
            "piece_ids": result["ids"],
            "n_pieces": F.array_size(result["ids"]),
            "lossless": result["lossless"],
        }
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode `ids` into a new or overwritten `text` column, stripping the leading space added by encoding.

    A null array decodes to null. Null, special and unknown ids within an array are skipped, and invalid UTF-8 bytes
    become replacement characters.
    """
    piece_bytes = vocabulary.spellings

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded_chunks = (
            _decode_pieces(id_lists[start : start + 100], piece_bytes)
            for start in range(0, len(id_lists), 100)
        )
        texts = [
            text_bytes.removeprefix(b" ").decode(errors="replace")
            for chunk in decoded_chunks
            for text_bytes in chunk.to_pylist()
        ]
        return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))

    return df.withColumn(text, decode_batch(ids))


def _encode(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> pa.Array:
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"")
    # Pieces include the space before a word, so prepend one for the first word too.
    prefixed = pc.if_else(
        pc.equal(pc.binary_length(text_bytes), 0),
        text_bytes,
        pc.binary_replace_slice(text_bytes, 0, 0, b" "),
    )
    ids, offsets = sample_pieces(*flatten_bytes(prefixed), seeds, vocabulary, alpha)
    id_lists = pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())
    lossless = pc.equal(_decode_pieces(id_lists, vocabulary.spellings), prefixed)
    return pa.StructArray.from_arrays([id_lists, lossless], ["ids", "lossless"])


def _decode_pieces(id_lists: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(piece_bytes)))
    data, piece_offsets = flatten_bytes(
        piece_bytes.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
    )
    return unflatten_bytes(
        data,
        piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
