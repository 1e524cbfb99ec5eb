"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.llm.decontamination import contamination_report
from shiftlake.llm.extraction import extract_main_text, train_block_labeller
from shiftlake.llm.jaccard import cluster_by_jaccard
from shiftlake.llm.kneser_ney import score_text, train_ngram_model
from shiftlake.llm.language import identify_language, train_language_model
from shiftlake.llm.packing import pack_documents, build_piece_manifest
from shiftlake.llm.rows import is_held_out
from shiftlake.llm.search import is_finite_vector, top_k
from shiftlake.llm.secret_scan import (
    NOVEL,
    PATTERNS,
    frequent_identifiers,
    scan_secrets,
)
from shiftlake.llm.sharding import assign_shards, links_by_key
from shiftlake.operators.joins import large
from shiftlake.runtime import checkpoint, scratch_folder

EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file used for packing, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 85% Jaccard similarity on 4-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of up to 4096 tokens and return the piece manifest."""
    docs = read_table(spark, data_dir, "documents")
    return build_piece_manifest(
        pack_documents(docs, default_tokenizer_path(), EOS_TOKEN_ID)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    text = extract_main_text(F.col("html"), train_block_labeller(pages))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding 20% out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(5)
    )
    prediction = identify_language(
        F.col("text"), train_language_model(docs.filter(~F.col("held_out")))
    )
    return docs.select("doc_id", "held_out", prediction.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts by kind.

    Secret values are never returned. ``base_sha256`` covers only the pattern matches, so it does
    not depend on the dictionary. ``value_spans`` excludes the names that values are assigned to.
    """
    docs = read_table(spark, data_dir, "documents")
    secret_spans = scan_secrets(F.col("text"), frequent_identifiers(docs))["spans"]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return F.array_join(formatted, ",")

    return docs.select("doc_id", secret_spans.alias("found")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        count_spans(NOVEL),
        format_spans(F.col("found"), "value_start").alias("value_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, co-locating duplicates where possible."""
    text = F.coalesce("text", F.lit(""))
    docs = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        )
    )
    assignments = assign_shards(docs, links_by_key(docs, "digest"), shards=16)
    return assignments.join(
        large(docs.select("doc_id", "text_crc32")), "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th vector by inner product, after quantizing to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    neighbours = top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, with 10% held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(10)
    )
    with scratch_folder(spark) as scratch_dir:
        model = train_ngram_model(
            docs.filter(~F.col("held_out")), f"{scratch_dir}/model"
        )
        scored = docs.select(
            "doc_id", "held_out", score_text(F.col("text"), model).alias("found")
        )
        return checkpoint(
            scored.select(
                "doc_id",
                "held_out",
                "found.n_tokens",
                "found.n_known",
                F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                "found.base_score",
                "found.score",
                "found.perplexity",
            )
        )
