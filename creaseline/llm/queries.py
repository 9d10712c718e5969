"""Entry points that run the corpus operators with production settings, given a SparkSession and a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm import (
    bpe,
    chats,
    embedding_dedup,
    packing,
    quality,
    secret_scan,
    token_files,
    url_filter,
)
from creaseline.llm.jaccard import JaccardJoin
from creaseline.llm.secret_examples import train_baseline_model
from creaseline.llm.tables import read_table
from creaseline.llm.tokens import read_tokenizer
from creaseline.operators.frames import ensure_parallelism
from creaseline.sources.workspace import checkpoint, new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID, FILE_END_ID = 1, 0
QUALITY_THRESHOLD = 0.3
FOLDS = 5

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"), "doc_id")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 128-, 512- and 2,048-token windows, returning one row per piece with a token id checksum."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.pack(
        read_table(spark, folder, "documents"), tokenizer, PACKING_END_ID
    )
    position_cols = ("sequence_id", "offset", "window", "step_id", "device")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *position_cols,
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    out_folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as compressed planes, read them back, and return each document's offset, length and checksum."""
    out_folder = out_folder or new_scratch_path(spark, "tokens")
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_table(spark, folder, "documents"), out_folder, tokenizer, FILE_END_ID
    )
    tokens = token_files.read_tokens(spark, out_folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the rule that matches its URL, falling back to block rules on its aliases."""
    return url_filter.apply_url_rules(
        read_table(spark, folder, "pages"),
        url_filter.build_rule_table(spark, URL_RULES),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return (
        JaccardJoin(read_table(spark, folder, "documents"))
        .groups()
        .drop("representative_id")
    )


def scanned_secrets(
    spark: SparkSession, folder: str, findings_path: str | None = None
) -> DataFrame:
    """Detect and redact credentials. ``findings_path`` is an optional path to a Parquet table of labelled findings."""
    documents = _documents(spark, folder)
    model = train_baseline_model(
        documents, spark.read.parquet(findings_path) if findings_path else None
    )
    n_secrets = F.size("secrets").cast("bigint").alias("n_secrets")
    return secret_scan.scan(documents, model).select(
        "doc_id", "n_candidates", n_secrets, "secrets", "text"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def quality_model(spark: SparkSession, folder: str) -> quality.RuleEnsemble:
    """Train the quality classifier on the corpus labels, holding out one fold."""
    return quality.fit(
        _documents(spark, folder),
        read_table(spark, folder, "labels").filter(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality. Labels of ``held_out`` documents are excluded from training."""
    scores = quality_model(spark, folder).score(_documents(spark, folder))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are a prefix or a later duplicate of another, and render the rest as ChatML."""
    return chats.deduplicate_and_render(read_table(spark, folder, "conversations"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, and keep the first of each cluster."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the streaming transducer, decode it, and return SHA-256 digests of both results."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(_documents(spark, folder), tokenizer, and_decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
