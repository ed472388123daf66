"""Jobs that apply each operator to a whole table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang), ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding). Texts and token ids are reported as digests, which keeps the
results small enough to compare between runs.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import bpe_decode, bpe_encode, read_ranks
from tablewright.llm.frames import text_or_empty
from tablewright.llm.html_extraction import extract_main_text, fit_weights
from tablewright.llm.jaccard_join import jaccard_join
from tablewright.llm.language_id import fit_language_identifier
from tablewright.llm.line_dedup import dedup_lines
from tablewright.llm.packing import split_documents, pack
from tablewright.llm.pii import find_personal_data
from tablewright.llm.pii_labelers import BASE_KINDS
from tablewright.llm.suffix_dedup import remove_duplicate_substrings
from tablewright.llm.tokens import TOKEN_DTYPE, tokenize, tokenizer_file
from tablewright.llm.top_k import top_k_search
from tablewright.plans.parallel import ensure_min_partitions


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *extra_columns
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, with components quantized to 1/1024."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(1024 * component.cast("double"))
        )

    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(_load_documents(spark, data_dir), words=4, threshold=0.85)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's placement and the CRC-32 of its ids."""
    tokenized = tokenize(
        ensure_min_partitions(_load_documents(spark, data_dir)),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    )
    return pack(
        split_documents(tokenized)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, returning each document's line counts and cleaned text digest."""
    cleaned = dedup_lines(_load_documents(spark, data_dir), min_chars=20, min_docs=3)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, returning each document's counts and cleaned text digest."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return remove_duplicate_substrings(
        _load_documents(spark, data_dir), window=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe_decode(
        bpe_encode(ensure_min_partitions(_load_documents(spark, data_dir)), ranks),
        ranks,
    ).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on the pages that have article markup."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    extracted = extract_main_text(ensure_min_partitions(pages), fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% ``held_out`` split is excluded from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = ensure_min_partitions(_load_documents(spark, data_dir, "lang")).withColumn(
        "held_out", is_held_out
    )
    identifier = fit_language_identifier(docs.filter(~F.col("held_out")))
    return identifier.transform(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a digest of those spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
