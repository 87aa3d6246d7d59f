"""Finding benchmark passages inside training documents, with DataFrame functions only.

A document can only hold an item's passage where it shares word shingles with the
item. Each shared shingle tells where a window of the item's size would start.
The exact weighted similarity of the window's and the item's shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.sinks import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Up to so many item shingles (16 bytes each) or matched documents are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


#: Letters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces, single letters."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none for shorter lists."""

    def hashes(w: Column) -> Column:
        runs = F.sequence(F.lit(0), F.size(w) - size)
        return F.when(F.size(w) >= size, F.transform(runs, lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(size)))))

    return F.get(F.transform(F.array(words), hashes), 0)  # binds the words once


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) hold the text of items (item_id, text): one row per document and item.

    Columns: doc_id, item_id, similarity (of the best window: shared over all
    shingles, each weighted by its occurrences), first_word and n_words of that
    window. An item of fewer than ``SHINGLE_WORDS`` words is one shingle of its
    own length. Items without words and rows with a null id or text match
    nothing; repeated rows give one match.
    """
    listed = items.where("item_id IS NOT NULL").select("item_id", word_list(F.col("text")).alias("words")).where("size(words) > 0")
    listed = listed.dropDuplicates(["item_id"]).withColumn("run", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    runs = sorted(row["run"] for row in listed.select("run").distinct().collect())
    found = [_find(documents, listed.where(F.col("run") == run), run) for run in runs or [SHINGLE_WORDS]]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _find(documents: DataFrame, items: DataFrame, run: int) -> DataFrame:
    placed = items.select("item_id", F.size("words").alias("n_words"), F.posexplode(shingles(F.col("words"), run)).alias("place", "gram"))
    item_grams = placed.groupBy("item_id", "gram").agg(F.count("*").alias("weight"))
    item_size = placed.groupBy("item_id", "n_words").agg(F.count("*").alias("n_grams"))

    named = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    grams = named.select("doc_id", F.posexplode(shingles(word_list(F.col("text")), run)).alias("at", "gram"))
    shared = materialize(
        grams.join(_small(placed.select("item_id", "place", "gram")), "gram")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("place").alias("met"), F.collect_set(F.greatest(F.col("at") - F.col("place"), F.lit(0))).alias("starts"))
        .join(item_size, "item_id")
        .where(F.col("met") >= SIMILARITY * F.col("n_grams"))  # repeated shingles count as often as in the similarity
        .select("doc_id", "item_id", "n_words", F.explode("starts").alias("first_word"))
    )
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "n_words", "first_word")).alias("windows"))
    read = named.join(wanted, "doc_id").select("doc_id", "windows", shingles(word_list(F.col("text")), run).alias("grams"))
    windows = read.select("doc_id", "grams", F.explode("windows").alias("w")).select(
        "doc_id", "w.*", F.slice("grams", F.col("w.first_word") + 1, F.col("w.n_words") - run + 1).alias("grams")
    )
    key = ["doc_id", "item_id", "first_word", "n_words"]
    window_grams = windows.dropDuplicates(key).select(*key, F.explode("grams").alias("gram")).groupBy(*key, "gram").agg(F.count("*").alias("weight"))

    own_grams = window_grams.select(*key, "gram", F.col("weight").alias("own"), F.lit(0).alias("wanted"))
    wanted_grams = shared.select(*key).distinct().join(item_grams, "item_id").select(*key, "gram", F.lit(0).alias("own"), F.col("weight").alias("wanted"))
    matched = (
        own_grams.union(wanted_grams)
        .groupBy(*key, "gram")
        .agg(F.sum("own").alias("own"), F.sum("wanted").alias("wanted"))
        .groupBy(*key)
        .agg((F.sum(F.least("own", "wanted")) / F.sum(F.greatest("own", "wanted"))).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words"))
    return matched.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), "best.n_words"
    )


def without_passages(documents: DataFrame, items: DataFrame, min_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that hold no item's passage, with all their columns; rows with a null id stay.

    Items of fewer than ``min_words`` words occur in ordinary text and remove nothing.
    """
    long_items = items.where(F.size(word_list(F.col("text"))) >= min_words)
    return documents.join(find_passages(documents, long_items).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
