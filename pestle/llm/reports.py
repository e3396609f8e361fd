"""Reports that each run one operator with production settings over a full table of a corpus directory.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each report returns one
row per input row, with digests in place of texts so that runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.llm.arrays import covered_length
from pestle.llm.decontamination import find_contamination
from pestle.llm.mixing import build_cyclic_weights, plan_mix
from pestle.llm.personal_data import PII_PATTERNS, sanitise
from pestle.llm.quality import evaluate_quality, learn_quality_rules
from pestle.llm.rows import text_or_empty
from pestle.llm.sharding import shuffle_into_shards
from pestle.llm.simhash import find_near_duplicate_groups
from pestle.llm.suffix_dedup import remove_repeats
from pestle.llm.tokens import count_tokens
from pestle.llm.toxicity import fit_toxicity, score_toxicity
from pestle.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, infer_seed_hosts
from pestle.storage import join_path

SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
WEIGHT_CYCLE = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether the row is in the toxicity evaluation split (a third of the ids); false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's PII matches by kind, and list the spans changed by sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return sanitise(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def shard_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shuffle documents into shards of equal row counts, and report each text's size and checksum after the shuffle.

    The size is the text's byte length plus one for a separator. Shards are balanced by row count rather
    than assigned by key, so ``grown_shard`` (a row's new shard if one were added) is always null.
    """
    return shuffle_into_shards(_read_texts(spark, corpus_dir), SHARDS).select(
        "doc_id",
        (_byte_length() + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, corpus_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_report(
    spark: SparkSession, corpus_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(_read_texts(spark, corpus_dir), vocab_path).select(
        "doc_id",
        _byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap as counts of matched words and benchmark items."""
    return find_contamination(
        _read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mix_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each source's target word count and how many words each document contributes to the mix."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text", "source")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_mix(docs, build_cyclic_weights(docs, WEIGHT_CYCLE))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's trust and distrust scores."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    classified = classify_urls(pages, URL_RULES, infer_seed_hosts(pages, URL_RULES))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the base and learned quality rules."""
    docs = _read_texts(spark, corpus_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, corpus_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte substrings, with a digest of the remaining bytes."""
    return remove_repeats(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        _byte_length().alias("n_bytes"),
        covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, corpus_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, corpus_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _byte_length() -> Column:
    return F.octet_length(text_or_empty()).cast("long")
