"""Run the corpus operators with production parameters on the tables in an input folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.embeddings import embedding_duplicates
from keelwatch.llm.licenses import scan_licenses
from keelwatch.llm.mixing import cycling_weights, mix_sources
from keelwatch.llm.packing import pack_documents
from keelwatch.llm.quality import judge_quality
from keelwatch.llm.sharding import place_in_shards, row_size_bytes
from keelwatch.llm.simhash import simhash_duplicates
from keelwatch.llm.substrings import remove_spans, repeated_spans
from keelwatch.llm.token_counts import count_tokens
from keelwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from keelwatch.llm.words import sanitized_text, extract_words

TOXICITY_THRESHOLD = 0.3
# License notices that are always reported separately, regardless of other findings.
_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out a quarter for evaluation."""
    return fit_toxicity(
        docs, _table(docs.sparkSession, folder, "labels").filter(~_is_held_out())
    )


def find_near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near-duplicates by SimHash on 4-word shingles, with a maximum Hamming distance of 4."""
    return simhash_duplicates(docs, shingle_words=4, max_distance=4)


def remove_duplicate_passages(docs: DataFrame) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_spans(docs, repeated_spans(docs, window=50))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights of 5, 2 and 1 and up to 3 epochs."""
    return mix_sources(
        docs, cycling_weights(docs, (5, 2, 1)), budget_share=1.0, max_epochs=3
    )


def build_sequence_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack 4096-token sequences and return each piece with its token IDs and their checksum."""
    tokenizer_path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, end_id=2, capacity=4096, by_word=True)
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols, "ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan = build_mix_plan(_table(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated words."""
    n_words = F.size(extract_words(sanitized_text())).cast("long").alias("n_words")
    deduplicated = remove_duplicate_passages(
        _table(spark, folder).select("doc_id", "text", n_words)
    )
    return deduplicated.withColumn("kept", extract_words(sanitized_text())).select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_pieces(_table(spark, folder), tokenizer_dir).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = _table(spark, folder)
    return score_toxicity(docs, train_toxicity_model(docs, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base notice positions, detected licenses and risk score."""

    def format_labels(findings_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.flatten(f"{findings_col}.labels"))), ","
        )

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*_BASE_PHRASES)
    )
    scanned = scan_licenses(_table(spark, folder)).withColumn("base", base_findings)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        "score",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9 and its duplicate group."""
    return embedding_duplicates(_table(spark, folder, "embeddings"), min_cosine=0.9)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(_table(spark, folder)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def token_report(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        _table(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents to keep: those with quality >= 0.5 that are not too short or repetitive."""
    fails_base_checks = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return judge_quality(_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, clustered by source, language and size.

    Shards are ranges of a space-filling curve, and adding a shard shifts all of them, so
    ``grown_shard`` is null.
    """
    sharded = place_in_shards(
        _table(spark, folder), 40, ["source", "lang", row_size_bytes()], "bytes"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
