"""Fixed-length embeddings for free text."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tablewright.functions.expressions import column
from tablewright.steps import Step

# Called once per Python worker. Returns a function that encodes a list of texts as a matrix.
EncoderFactory = Callable[[], Callable[[list[str]], np.ndarray]]

EMBEDDING_SIZE = 384
TEXTS_PER_BATCH = 256

# Letters, marks and digits of any script, including those newer than the JVM's Unicode tables.
_WORD = r"[\p{L}\p{M}\p{N}\p{Cn}]+"


@dataclass(eq=False)
class EmbedText(Step):
    """Replaces a text column with L2-normalised arrays of ``size`` floats. Nulls are treated as empty strings.

    ``encoder`` is an ``EncoderFactory`` or a ``sentence_transformers`` model name; only a model name
    can be saved. The default uses feature hashing, which needs no download or Python workers but
    captures word overlap rather than semantic similarity.
    """

    name: str
    size: int = EMBEDDING_SIZE
    encoder: EncoderFactory | str | None = None

    def inputs(self):
        return [self.name]

    def apply(self, df):
        text = F.coalesce(column(self.name).cast("string"), F.lit(""))
        if self.encoder is not None:
            factory = (
                _sentence_transformer_factory(self.encoder)
                if isinstance(self.encoder, str)
                else self.encoder
            )
            return df.withColumn(self.name, _encode_text(text, factory, self.size))
        tokens = df.withColumn(
            "_words", F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
        )
        term_counts = HashingTF(
            inputCol="_words", outputCol="_counts", numFeatures=self.size
        ).transform(tokens)
        normalised_df = Normalizer(inputCol="_counts", outputCol="_unit").transform(
            term_counts
        )
        return normalised_df.withColumn(
            self.name, vector_to_array(F.col("_unit"), "float32")
        ).drop("_words", "_counts", "_unit")


def _sentence_transformer_factory(model_name: str) -> EncoderFactory:
    def load_encoder():
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "a named embedding model needs sentence-transformers on the executors"
            ) from error
        return SentenceTransformer(model_name).encode

    return load_encoder


def _encode_text(text: Column, factory: EncoderFactory, size: int) -> Column:
    def make_predict_fn():
        encode = factory()

        def embed_batch(texts: np.ndarray) -> np.ndarray:
            vectors = np.asarray(encode(texts.tolist()), dtype=np.float32)
            if vectors.shape != (len(texts), size):
                raise ValueError(
                    f"the encoder returned shape {vectors.shape}, not {size} numbers per text"
                )
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            return vectors / np.where(norms > 0, norms, 1)

        return embed_batch

    return predict_batch_udf(
        make_predict_fn, return_type=ArrayType(FloatType()), batch_size=TEXTS_PER_BATCH
    )(text)
