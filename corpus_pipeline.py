"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs`` and fits any models on that input. All
stages except the last preserve the input columns and keep ``n_chars`` up to date. Every stage accepts an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import use_small_batches
from tablewright.llm.jaccard_join import drop_near_duplicates
from tablewright.llm.language_id import fit_language_identifier
from tablewright.llm.line_dedup import dedup_lines
from tablewright.llm.packing import split_documents, pack
from tablewright.llm.pii import mask_personal_data
from tablewright.llm.tokens import tokenize, tokenizer_file
from tablewright.plans.storage import materialize


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the input in a ``row`` struct so result columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, or whose text is null or has no letters.

    Unlabelled documents are classified the same way as labelled ones.
    """
    use_small_batches(spark)
    return (
        fit_language_identifier(docs)
        .transform(_wrap_input_rows(docs))
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, keeping them only in the last document.

    Documents left blank are dropped. Those with no lines removed, including null or empty ones, are unchanged.
    """
    use_small_batches(spark)
    # Replace the nested text with a null flag to avoid shuffling the text twice.
    row_with_null_flag = F.col("row").withField("text", F.col("text").isNull())
    deduped_df = dedup_lines(
        _wrap_input_rows(docs).withColumn("row", row_with_null_flag)
    )
    filtered_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    restored_row = F.col("row").withField(
        "text", F.when(~F.col("row.text"), F.col("text"))
    )
    return _refresh_char_count(
        filtered_df.select(restored_row.alias("row")).select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping a single row with the smallest ID in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words
    or no ID are not clustered and are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type. No rows are dropped, and null text stays null."""
    return _refresh_char_count(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2,048-token sequence.

    Null or empty text produces only the end-of-text token.
    """
    use_small_batches(spark)
    return pack(split_documents(tokenize(docs, tokenizer_file("byte_bpe_50k.json"))))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("pii", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
