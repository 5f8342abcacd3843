"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is
written to the shared checkpoint directory and read back, so losing an executor never reruns a stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.llm.frames import store, unwrap_row, wrap_row
from kerf.llm.line_dedup import dedup_lines
from kerf.llm.minhash import drop_near_duplicates
from kerf.llm.packing import pack_documents
from kerf.llm.queries import (
    sample_balanced_mix,
    read_table,
    get_tokenizer_file,
    train_toxicity_model,
)
from kerf.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep documents without text."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents whose lines were all removed. Keep documents without text."""
    deduped = dedup_lines(_select_input_columns(docs, "doc_id", "text"))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    remaining_docs = deduped.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_lines"))
    )
    return unwrap_row(remaining_docs.select(updated_row.alias("row")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Keep documents without words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic mix. Null counts as its own source or language."""
    return unwrap_row(
        sample_balanced_mix(
            _select_input_columns(docs, "doc_id", "text", "lang", "source")
        ).filter("selected")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks into 1,024-token sequences. Treat null text as empty."""
    return pack_documents(docs, get_tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _select_input_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only an operator's input columns, so its output cannot overwrite any other column."""
    return wrap_row(docs, **{name: F.col(name) for name in columns})
