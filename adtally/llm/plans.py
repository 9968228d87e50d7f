"""Plans that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``) and ``embeddings`` (``vec_id``, ``embedding``). When an
operator produces text, token ids or files, its plan reports their checksums so that runs can be
audited and compared.
"""

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from adtally.llm.batches import text_or_empty
from adtally.llm.collision_counting import find_near_duplicate_vectors
from adtally.llm.hilbert_shards import assign_shards
from adtally.llm.language_model import score_with_attention
from adtally.llm.packing import pack_documents
from adtally.llm.piece_codec import PieceModel, round_trip
from adtally.llm.quality_ranking import PASS_THRESHOLD, rank_quality
from adtally.llm.set_sketch import group_near_duplicates_by_shingles
from adtally.llm.subwords import get_vocabulary_path
from adtally.llm.suffix_trees import remove_repeats
from adtally.llm.token_store import TokenStore
from adtally.llm.unigrams import score_with_unigrams
from adtally.operators.lookup import join_on
from adtally.scratch import temporary_folder
from adtally.session import ensure_min_parallelism
from adtally.sources.archive import Archive

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

# The SQL queries below are brute-force reference implementations in DuckDB's dialect.
_WORD_REGEX_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_uppercase.lower()}')"
)


def _components_sql(table: str, key: str) -> str:
    """Build CTEs for the connected ``components`` of the symmetric edges ``links(one, other)``."""
    return f"""
    reached AS (
        SELECT {key}, {key} AS origin FROM {table}
        UNION
        SELECT other, origin FROM reached JOIN links ON one = {key} AND origin < other
    ),
    components AS (SELECT {key}, min(origin) AS component_id FROM reached GROUP BY {key})
    """


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the 25% held out for evaluation."""
    return Archive(spark, folder).table("labels").filter(~_in_fold(2, 4))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out 25% of them from training."""
    _, scores = rank_quality(
        _read_documents(spark, folder), read_training_labels(spark, folder)
    )
    return scores.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (col("score") >= PASS_THRESHOLD).cast("int").alias("predicted"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, and report the words removed per document."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeats(
        _read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REMOVE_REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_REGEX_SQL}) AS found FROM documents)
),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
),
judged AS (
    SELECT doc_id, place, word, len(passage) = 20
           AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's position."""
    pieces = pack_documents(
        _read_documents(spark, folder), get_vocabulary_path(WORD_VOCABULARY), END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def link_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components at a cosine similarity of 0.9 or more."""
    return find_near_duplicate_vectors(
        Archive(spark, folder).table("embeddings"), threshold=0.9
    )


LINK_SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
),
{_components_sql("embeddings", "vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM components
"""


def round_trip_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with the SentencePiece model and decode it again."""
    model = PieceModel.load(get_vocabulary_path(PIECE_MODEL))
    texts = ensure_min_parallelism(
        _read_documents(spark, folder).select("doc_id", "text")
    )
    round_tripped = texts.withColumn("pieces", round_trip("text", model)).select(
        "doc_id", "pieces.*"
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and read them back."""
    store = TokenStore(spark, temporary_folder(spark))
    store.write(
        _read_documents(spark, folder), get_vocabulary_path(WORD_VOCABULARY), END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by language, source and length into 40 shards balanced by row count."""
    record_header_bytes = 16
    dimensions = ["lang", "source", "n_chars"]
    doc_metadata = _read_documents(spark, folder).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + record_header_bytes).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        *dimensions,
    )
    return assign_shards(doc_metadata, dimensions, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text with the attention model and a unigram baseline, using a 10% holdout."""
    documents = _read_documents(spark, folder).select(
        "doc_id",
        "text",
        _in_fold(0, 10).alias("held_out"),
        xxhash64("text").alias("text_hash"),
    )
    is_training = ~col("held_out")
    join_keys = ["doc_id", "text_hash", "held_out"]
    _, scores = score_with_attention(
        documents, get_vocabulary_path(WORD_VOCABULARY), is_training
    )
    baseline = score_with_unigrams(documents, is_training)
    return join_on(baseline, scores.dropDuplicates(join_keys), join_keys).drop(
        "text_hash"
    )


#: Reference query for ``score_likelihood``, without the attention model's ``score``. DuckDB has no
#: CRC-32, so a ``folds`` table must supply ``held_out`` for each ``doc_id``.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_REGEX_SQL}), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes GROUP BY ALL
"""


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of 0.85 or more on five-word shingles."""
    return group_near_duplicates_by_shingles(
        _read_documents(spark, folder), threshold=0.85
    ).drop("n_rows")


GROUP_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
    )) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_REGEX_SQL}) AS words FROM documents)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes s ON s.doc_id = one JOIN sizes t ON t.doc_id = other
    WHERE 100 * shared >= 85 * (s.n_shingles + t.n_shingles - shared)
),
{_components_sql("documents", "doc_id")}
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept
FROM sizes JOIN components USING (doc_id)
"""
