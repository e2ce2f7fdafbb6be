"""Queries that run each operator on a full corpus table with production settings.

Each query takes a SparkSession and a corpus directory containing the Parquet tables `documents`,
`labels`, `benchmark`, `embeddings` and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tidemark.llm.corpus import in_fold, read_documents, read_table
from tidemark.llm.decontamination import contamination_report, find_overlaps
from tidemark.llm.jaccard import jaccard_components
from tidemark.llm.language_model import score_texts, train_language_model
from tidemark.llm.packing import split_into_pieces, pack_pieces
from tidemark.llm.secret_scan import PATTERNS, find_secrets, fit_fdr_thresholds
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import resolve_tokenizer_path
from tidemark.llm.top_k import quantize, top_inner_products
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_spam,
)
from tidemark.workspace import create_scratch_path

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _is_held_out_label() -> Column:
    return in_fold("doc_id", 3, 1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity training split: two thirds of `labels`, with the rest held out."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out_label())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passages."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out_label().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Split `docs` into training pieces, each with its token ids and their CRC32 checksum."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(), capacity=SEQUENCE_TOKENS, end_id=2
    )
    return pieces.select(
        *pieces.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, returning one row per piece."""
    piece_metadata = training_pieces(read_documents(spark, data_dir)).drop("ids")
    return pack_pieces(piece_metadata, capacity=SEQUENCE_TOKENS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    path = create_scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(),
        end_id=0,
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector by inner product, quantized at scale 256."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbors = top_inner_products(vectors.where(col("id") % 50 == 0), vectors, k=5)
    return neighbors.withColumnRenamed("id", "vec_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold("doc_id", 7, 2)
    model = train_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to its template's spam rate."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), looks_like_spam("html"), URL_RULES
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark passage, which one, and by how much."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = find_overlaps(read_documents(spark, data_dir), benchmark)
    return contamination_report(read_table(spark, data_dir, "documents"), overlaps)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    docs = read_documents(spark, data_dir)
    return find_secrets(docs, fit_fdr_thresholds(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
