"""Ready jobs over the table of documents; each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe, language_id, lexical_search, license_scan, line_dedup, ngram_join, packing, quality_rules, secret_scan, token_records, toxicity,
)
from ledgerloom.llm.tokens import read_tokenizer
from ledgerloom.session import cut_lineage, workspace


def _send_fewer_texts_at_once(spark: SparkSession) -> None:
    """Python workers get texts in batches; ten thousand rows, the usual number, take much memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _send_fewer_texts_at_once(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences whose notices each document holds."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer = byte_bpe.tokenizer_of_ranks(ranks)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two of three folds."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_languages(docs, language_id.learn_languages(docs, fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "typical")


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary records; then read every record back."""
    files = f"{workspace(spark)}/token-records-{uuid.uuid4().hex}"
    token_records.write_token_records(_table(spark, folder, "documents"), files, read_tokenizer("word_bpe_49k.json"), end_id=1)
    records = token_records.read_index(spark, files)
    return token_records.read_token_records(records, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _measured(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", "lang", quality_rules.measures(docs["text"]).alias("m")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    judged = quality_rules.judge_quality(_measured(_table(spark, folder, "documents")), _table(spark, folder, "labels"))
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each basic kind, and where all of them are."""
    def of(kinds: tuple[int, ...]) -> Column:
        return F.filter("spans", lambda span: span["rule"].isin(*kinds))

    def written(spans: Column) -> Column:
        names = F.array(*(F.lit(rule.kind) for rule in secret_scan.RULES))
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["rule"]), span["start"], span["end"])), ",")

    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    counts = [F.size(of((k,))).cast("long").alias(f"n_{secret_scan.RULES[k].kind}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(written(of((0, 1, 2))), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: documents that share 85 % of their four-word shingles, directly or through others."""
    return ngram_join.link_documents(_table(spark, folder, "documents"), words=4, percent=85)


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.learn_toxicity(docs, labels, fold(4) != 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of the labels."""
    docs = _table(spark, folder, "documents")
    found = toxicity.score_toxicity(docs, _toxicity_model(docs, _table(spark, folder, "labels")))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find passages that leaked into the corpus."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), best=50)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more have: how many went, and a digest of what stays."""
    cleaned = line_dedup.without_repeated_lines(_table(spark, folder, "documents"), least=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: documents that pass the quality rules."""
    return quality_rules.good_documents(docs, cut_lineage(
        quality_rules.certified_cutoffs(_measured(docs), _table(spark, folder, "labels"))))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: documents that don't count as toxic."""
    return toxicity.without_toxic(docs, _toxicity_model(docs, _table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: one document of each group that shares 80 % of its five-word shingles."""
    _send_fewer_texts_at_once(spark)
    return ngram_join.without_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: all documents, with the secrets in their texts replaced by their kinds."""
    return secret_scan.without_secrets(docs)


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: token ids of all documents, placed in sequences of 1,024."""
    _send_fewer_texts_at_once(spark)
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), end_id=0)
