"""From raw documents to token ids: drop toxic texts and near copies, hide personal data, mix sources, encode.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
``run`` writes every stage's result as Parquet below ``spark.checkpoint.dir``
and gives it to the next stage, so a lost executor never costs more than one
stage. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm import mixing, ngram_jaccard, pieces, pii, toxicity
from querylens.llm.joins import if_small_broadcast
from querylens.llm.tables import stored, unused_name
from querylens.sources.store import cut_lineage, state_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, does not find toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels, ("quality", "toxic")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group that links by 80 % of its five-word shingles: the one stored first.

    Every row has a key of its own for this, so rows that repeat an id with
    another text stay, and copies without an id go.
    """
    key = unused_name(docs, "row")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    groups = ngram_jaccard.near_duplicates(rows, id_col=key, words=5, threshold=(4, 5))
    copies = cut_lineage(groups.where(F.col("component_id") != F.col(key)).select(key))
    return rows.join(if_small_broadcast(copies), key, "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = pii.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the sources' target weights ask for, in shuffled shards."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode(docs, pieces.Vocabulary.load(pieces.default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
