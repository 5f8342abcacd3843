"""Predefined queries that apply each corpus operator to a full table in an input folder."""

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.scratch import create_scratch_folder
from kerf.llm import warc
from kerf.llm.embedding_dedup import group_similar_embeddings
from kerf.llm.frames import utf8
from kerf.llm.html_text import extract_text
from kerf.llm.line_dedup import dedup_lines
from kerf.llm.minhash import MinHashConfig, group_near_duplicates
from kerf.llm.mixing import Temperature, sample_mixture, with_topic_and_size
from kerf.llm.packing import pack_documents
from kerf.llm.substring_dedup import remove_repeats
from kerf.llm.top_k import top_k
from kerf.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kerf.llm.vectors import quantize

TOKENIZER_FILE = "byte_bpe_50k.json"
# Keep the natural topic distribution, but downweight large languages and sources in favour of small ones.
MIX_TARGETS = {
    "topic": Temperature(1.0),
    "lang": Temperature(1.5),
    "source": Temperature(2.0),
}
MIX_SAMPLE_FRACTION = 0.7


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a digest of the remainder."""
    n_bytes = F.octet_length(utf8("text")).cast("long")
    return remove_repeats(read_table(spark, sf_dir, "documents"), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remainder")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove document lines that are within edit distance 2 of an earlier line."""
    deduplicated = dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's match count and cluster at a cosine similarity of at least 0.9."""
    return group_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each chunk's position and token id checksum."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), get_tokenizer_file()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"),
        MinHashConfig(shingle_words=3, percent=85),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability in the balanced mix and whether it was selected."""
    mixed = sample_balanced_mix(read_table(spark, sf_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's verified record."""
    pages = read_table(spark, sf_dir, "pages")
    now = datetime.datetime.now(datetime.UTC)
    files = warc.write_archives(pages, create_scratch_folder(spark, "warc"), now)
    index = warc.resolve_revisits(warc.read_archives(files))
    if corrupt_record := index.filter(F.isnotnull("error")).first():
        raise OSError(
            f"{corrupt_record.error} at byte {corrupt_record.offset} of {corrupt_record.file}"
        )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return index.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the tokenizer definition in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on a folder's labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def sample_balanced_mix(docs: DataFrame) -> DataFrame:
    """Assign topics by keyword, then sample documents to match `MIX_TARGETS`."""
    return sample_mixture(with_topic_and_size(docs), MIX_TARGETS, MIX_SAMPLE_FRACTION)


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
