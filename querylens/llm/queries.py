"""The corpus operations applied to whole stored tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm import (
    alignment, chat, fingerprints, language_id, line_dedup, masked_lm, mixing,
    ngram_jaccard, pieces, pii, quality, structure, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles agree by at least 90 %."""
    return ngram_jaccard.near_duplicates(_table(spark, data_dir, "documents"), words=3, threshold=(9, 10))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain over the two labelled columns: quality, then toxic."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels"), ("quality", "toxic"))
    return toxicity.score(docs, model)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to the language's usual make-up and a verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    return quality.judge(docs, quality.references(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, all spans, and a digest of the base spans."""
    found = pii.find(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("pii", lambda s: s["kind"])
    base = F.filter("pii", lambda s: s["kind"].isin(*(k.name for k in pii.BASE_KINDS)))
    return found.select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}")
            for k in pii.BASE_KINDS
        ),
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list(F.col("pii")).alias("spans"),
    )


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its text under the loss, read back from the formatted text."""
    rendered = chat.render(chat.replay(events))
    out = rendered.select(
        "conv_id", chat.formatted(F.col("segments")).alias("formatted"), chat.trained_text(F.col("segments")).alias("loss")
    ).withColumn("turns", chat.parse(F.col("formatted")))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the repaired text's digest of every conversation."""
    return structure.summarize(structure.repair(messages))


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited forms, with the likeness to these and to the next text.

    ``docs`` has doc_id, text, edited and next_text.
    """
    sketches = docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(fingerprints.words(F.col(c)).alias(c) for c in ("text", "edited", "next_text")),
    ).withColumns({c: fingerprints.sketch(F.col(c)) for c in ("text", "edited", "next_text")})
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("text")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, repeats counted."""
    planned = mixing.plan(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return planned.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.size("mix_shards")).alias("taken"),
        F.col("mix_shards").alias("shards"),
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a masked model of the whole corpus."""
    docs = _table(spark, data_dir, "documents")
    return masked_lm.score(docs, masked_lm.fit(docs))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode(_table(spark, data_dir, "documents"), pieces.Vocabulary.load(pieces.default_model()))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies share out every document, and how well the corpus supports their links."""
    aligned = alignment.align(_table(spark, data_dir, "documents"), *alignment.default_tokenizers())
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return alignment.with_support(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", F.col("support").alias("count_sum"), F.col("groups").alias("groups_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id has, as a digest of the text left."""
    kept = line_dedup.LineIndex.empty(spark).add(_table(spark, data_dir, "documents"))[1]
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
