"""From raw documents to a tokenized training corpus.

``STAGES`` are applied in order; each takes (spark, docs, source_dir) and works on
everything the stage before it kept. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import byte_bpe, decontaminate, language, near_duplicates, quality
from touchcredit.llm.queries import read, tokenizer_file
from touchcredit.sources.sinks import materialize

#: A document stays when its quality score is at least this.
MIN_QUALITY = 0.5
#: A document stays when its main language has at least this share of its letters.
MIN_LANGUAGE_SHARE = 0.5


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the columns of these names renamed, and what selects its columns as they were."""
    held = {name: f"_held_{name}" for name in names if name in docs.columns}
    return docs.withColumnsRenamed(held), [F.col(held.get(name, name)).alias(name) for name in docs.columns]


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose statistics look like those labelled good; null and empty texts go."""
    forest = quality.fit(docs, read(spark, source_dir, "labels"))
    worded, columns = _set_aside(docs.where("length(trim(text)) > 0"), "score")
    return quality.score(worded, forest).where(F.col("score") >= MIN_QUALITY).select(columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents mostly in one language known from the corpus, whose ``lang`` is set to it; texts without letters go."""
    unnamed, columns = _set_aside(docs, "lang_pred", "score", "spans")
    found = language.identify(unnamed, language.fit(docs))
    sure = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return sure.withColumn("lang", F.col("lang_pred")).select(columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; null and empty texts and rows without an id stay."""
    return near_duplicates.keep_one_of_each(docs, shingle_words=5, percent=80).select(docs.columns)


def keep_without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item's text; items of fewer than five words and rows without a text or id match nothing."""
    return decontaminate.without_passages(docs, read(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their token ids, none for null and empty texts; ids that don't decode to their text would fail the job."""
    encoded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    same = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")).cast("binary"))
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")))
    return encoded.withColumn("token_ids", checked).withColumn("n_tokens", F.size("token_ids")).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_text),
    ("language ID", keep_known_language),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_without_benchmarks),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = read(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
