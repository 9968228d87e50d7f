"""Small synthetic corpora and shared test helpers."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tu sha vor el in dé ßu po".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "One  two\tthree\n",
    "   indented\r\n" + " " * 40 + "far ▁marked▁▁ end ",
    "no break em space \x1c\x85 café ́alone İstanbul ΟΔΟΣ ﬁn",
    "日本語のテキスト 🙂🙃 \x00 \U0010ffff �",
    "it's <|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> e.g., 3.14 a.'s x...y",
    "x" * 5000,
    "again " * 300,
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "score size start spans group node row ids text_hash bucket weight position shard document "
    "length n_tokens count value kept_0 features digest"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(["the", "a", "is", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            + rng.choice([""] * 9 + ["."])
        )
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def generate_corpus(seed: int = 0) -> dict[int, str | None]:
    """Generate texts with duplicates, near-duplicates of varying similarity, shared passages and edge cases."""
    rng = random.Random(seed)
    passage = generate_words(rng, 60)
    documents = [generate_words(rng, rng.randint(1, 200)) for _ in range(60)]
    documents += [
        generate_words(rng, rng.randint(0, 30)) + passage + generate_words(rng, 5)
        for _ in range(40)
    ]
    for num_copies in (2, 5, 80):
        original = generate_words(rng, 150)
        documents += [
            apply_random_edits(rng, original, rng.randint(0, 5))
            for _ in range(num_copies)
        ]
    revision = generate_words(rng, 200)
    for _ in range(25):
        documents.append(revision := apply_random_edits(rng, revision, 2))
    long_doc = generate_words(rng, 30_000)
    documents += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        [word.upper() for word in passage],
        passage,
    ]
    texts = [
        rng.choice([" ", " ", "\n", "  "]).join(words) for words in documents
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return dict(zip(rng.sample(range(-50, 10**12), len(texts) - 2) + [-7, 0], texts))


def create_documents_df(
    spark: SparkSession, rows, num_partitions: int = 3
) -> DataFrame:
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
