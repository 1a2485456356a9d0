"""Jobs over whole tables: each applies one operator and digests its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import (chat, decontamination, embedding_groups, language, line_dedup, lm_scoring, packing,
                          periodic_runs, quality, ranked_search, secret_scan, sharding, simhash_dedup)

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents", "doc_id", "text")


def _ranks() -> bytes:
    return packing.read_ranks(os.environ["TOKENIZER_DIR"])


def _part(n: int):
    """A stable split of the documents into ``n`` parts, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _digest(text) -> DataFrame:
    return F.sha2(text, 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and
    in which items, to clean a training corpus before models are evaluated."""
    report = decontamination.contamination_report(
        _texts(spark, data_dir), _table(spark, data_dir, "benchmark", "item_id", "text"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         _digest(F.array_join("items", ",")).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, to mask them before training."""
    docs = _texts(spark, data_dir)
    found = secret_scan.find_secrets(docs, secret_scan.train_ratio(secret_scan.labelled_strings(docs)))

    def count(kind: int):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        _digest(secret_scan.span_list("known")).alias("base_sha256"),
                        secret_scan.span_list("secrets").alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it is good enough to train on."""
    report = quality.quality_report(_texts(spark, data_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(_part(4) != 2))
    return language.detect_language(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of nearly equal size for each document, and its place there."""
    docs = _texts(spark, data_dir)
    shard_of = sharding.even_map(sharding.slot_bytes(docs), SHARDS)
    sized = sharding.assign_shards(docs, shard_of).select(
        "doc_id", sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "vslot")
    return sharding.with_places(sized, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "vslot")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a model of nine tenths of them."""
    docs = _texts(spark, data_dir)
    scored = lm_scoring.score_documents(docs, docs.where(_part(10) != 0), _ranks(), keep_text=False)
    return scored.select("doc_id", (_part(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the lines that others hold too."""
    return line_dedup.drop_repeated_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _digest(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in up to four bits."""
    prints = simhash_dedup.with_fingerprint(_texts(spark, data_dir), keep_text=False)
    return simhash_dedup.group_near_copies(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Conversations in the training template, digested from what is read back
    from it: turns, and the text that counts for the loss."""
    chats = chat.render(chat.fold_messages(chat.turn_events(conversations)))
    read = chats.select("conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
                        chat.loss_text(F.col("segments")).alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _digest(turns).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), _digest("loss").alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document, or of its pieces, in training sequences."""
    pieces = packing.token_pieces(_texts(spark, data_dir), _ranks(), keep_text=False)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of each document that loop, the one with the most repeats first
    of all, to find broken exports and generated text that got stuck."""
    found = periodic_runs.find_runs(documents.select("doc_id", "text"), keep_text=False)
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]  # compares length / period exactly
    order = F.array_sort("runs", lambda a, b: F.when(more(a, b) != 0, F.signum(more(b, a))).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("most", F.get(order, 0))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    _digest(F.array_join(lines, "")).alias("runs_sha256"), _digest("collapsed").alias("collapsed_sha256")))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see from where a
    model may know it in other words."""
    return ranked_search.search(_texts(spark, data_dir), _table(spark, data_dir, "benchmark", "item_id", "text"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same, to keep one of each."""
    return embedding_groups.group_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
