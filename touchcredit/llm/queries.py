"""The operators applied to whole tables of a source folder, each a function of (spark, source_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import (
    byte_bpe,
    credentials,
    decontaminate,
    html_text,
    language,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    token_counts,
    vector_codes,
    warc,
)
from touchcredit.sources.sinks import materialize, shared_dir


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table of the source folder."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    documents = read(spark, source_dir, "documents")
    forest = quality.fit(documents, read(spark, source_dir, "labels").where(~held_out(3, 1)))
    scored = quality.score(documents.select("doc_id", "text"), forest)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(documents, tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document and its spans, learned from three quarters of the documents."""
    documents = read(spark, source_dir, "documents")
    model = language.fit(documents.where(~held_out(4, 2)))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "spans")


def near_duplicates_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: at least 85 of 100 three-word shingles shared."""
    groups = near_duplicates.near_duplicate_groups(read(spark, source_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages, html_text.learn(pages)).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read(spark, source_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to web archives in the shared folder and read back."""
    path = f"{shared_dir(spark)}/touchcredit/archives/{uuid.uuid4().hex}"
    warc.write(read(spark, source_dir, "pages"), path)
    return warc.read_records(spark, path)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item."""
    return decontaminate.find_passages(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


_CODED = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"


def coded_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte code of every vector, its error, and the summed error of the vectors with its label."""
    vectors = read(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn(vectors)
    if books is None:
        return spark.createDataFrame([], _CODED)
    coded = materialize(vector_codes.encode(vectors, books).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Every document's repeated word sequences: their number, the most repeated one, and digests of all and of the text without them."""
    found = repeats.find_runs(documents.select("doc_id", "text"))
    # Two exact quotients of word counts differ by more than a double's precision.
    best = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"]))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"_best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("(1000 * _best.length) div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known format, a digest of those, and where all of them are."""
    found = credentials.scan(read(spark, source_dir, "documents").select("doc_id", "text"))
    formats = [name for name, *_ in credentials.FORMATS]
    counts = [F.size(_of_kinds(name)).cast("bigint").alias(f"n_{name}") for name in formats]
    digest = F.sha2(_listed(_of_kinds(*formats)).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("credentials")).alias("spans"))


def _of_kinds(*names: str) -> Column:
    return F.filter("credentials", lambda c: c["kind"].isin(*names))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")
