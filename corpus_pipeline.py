"""A four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables.
Its output is materialized as Parquet on shared storage and read back by the next stage, so
executor loss never recomputes an earlier stage. All stages but the last preserve their input
columns, whatever their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.packing import pack_documents
from adtally.llm.plans import END_ID, WORD_VOCABULARY, read_training_labels
from adtally.llm.quality_ranking import filter_by_quality
from adtally.llm.set_sketch import without_near_duplicates
from adtally.llm.subwords import get_vocabulary_path
from adtally.llm.suffix_trees import deduplicate_passages
from adtally.scratch import materialize
from adtally.sources.archive import Archive


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Rows are classified on their full text alone, with null treated as empty, so duplicate rows
    get the same result. Nothing is dropped if no document is labelled bad.
    """
    return filter_by_quality(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, 0.8 similarity).

    Rows that share an id are deduplicated to one. Rows with a null id or no words are not clustered.
    """
    return without_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every passage of 20 words or more.

    A document that loses all its words is dropped; null, empty and short texts are unchanged. Rows
    with a null id are ordered last, and rows with the same id and text get the same result.
    """
    return deduplicate_passages(docs, min_words=20)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their token ids.

    A null or empty text is encoded as just the end-of-document token.
    """
    return pack_documents(docs, get_vocabulary_path(WORD_VOCABULARY), END_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed segments."""
    docs = Archive(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
