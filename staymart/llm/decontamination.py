"""Finding benchmark passages in training documents with a positional inverted index.

The index stores where each word that occurs in the benchmark stands in each
document.  A phrase is looked up from its rarest word: every posting of that word,
shifted by the word's offset in the item, gives an alignment of item and document.
The postings of the item's other words are then intersected with the alignment,
and runs of consecutive agreeing words are the matches.

Proximity matches come from the same index: passages of which most words stand near
their places, though some were changed, left out or inserted.  Everything is DataFrame
code; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.storage import saved
from staymart.session import maybe_broadcast

WINDOW_WORDS = 13
#: A document is contaminated when one word in so many lies in a match.
HIT_SHARE = 20
#: A proximity match may lack one word in so many, and its words may be shifted by so many places.
LACKING_SHARE, SLOP = 4, 3
#: Neighbouring positions that are joined together.
POSITION_BLOCK = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """The words of a text, between blank entries.

    A-Z count as a-z; words are runs of digits, letters a-z and characters beyond
    ASCII.  The last entry is always blank, and the first is when the text does
    not begin with a word.
    """
    return F.split(F.translate(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), _UPPER, _LOWER), _BETWEEN)


def item_words(benchmark: DataFrame) -> DataFrame:
    """One row per word of each item: item (its own number), item_id, at (0, 1, ...), word, words (in the item)."""
    items = benchmark.select("item_id", F.filter(word_list(F.col("text")), lambda w: w != "").alias("list"))
    items = items.where("item_id is not null").distinct().withColumn("item", F.monotonically_increasing_id())
    return items.select("item", "item_id", F.size("list").alias("words"), F.posexplode("list").alias("at", "word"))


def build_index(documents: DataFrame, vocabulary: DataFrame, words: int) -> DataFrame:
    """Postings (document, doc_id, place, term) of the vocabulary's words (term, word) in all documents.

    Blank entries are kept as term -1: they tell where each document ends.
    """
    blank = vocabulary.sparkSession.range(1).select(F.lit(-1).cast("long").alias("term"), F.lit("").alias("word"))
    terms = vocabulary.unionByName(blank)
    numbered = documents.select(
        F.monotonically_increasing_id().alias("document"), F.col("doc_id").cast("long").alias("doc_id"), word_list(F.col("text")).alias("list")
    )
    tokens = numbered.select("document", "doc_id", F.posexplode("list").alias("place", "word"))
    return saved(tokens.join(maybe_broadcast(terms, words + 1), "word").select("document", "doc_id", "place", "term"))


def rarest_words(items: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """For every window of each item its rarest word: item, at, term, words."""
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    counted = items.join(frequency, "term")  # an item word without postings rules its windows out
    size = F.least(F.col("words"), F.lit(window))
    first = F.greatest(F.col("at") - size + 1, F.lit(0))
    last = F.least(F.col("at"), F.col("words") - size)
    in_windows = counted.withColumn("start", F.explode(F.sequence(first, last)))
    best = in_windows.groupBy("item", "start").agg(
        F.min(F.struct("n", "at", "term", "words")).alias("best"), F.count("*").alias("found"), F.first(size).alias("size")
    )
    return best.where("found = size").select("item", "best.at", "best.term", "best.words").distinct()


def find_matches(items: DataFrame, postings: DataFrame, words: int, window: int = WINDOW_WORDS) -> DataFrame:
    """Exact matches of at least ``window`` words, or of a whole shorter item.

    Returns document, item, first and last (the matching words' places).
    """
    anchors = maybe_broadcast(rarest_words(items, postings, window), words)
    shift = (F.col("place") - F.col("at")).alias("shift")
    aligned = postings.join(anchors, "term").select("document", "item", "words", shift).distinct()
    block = lambda place: F.floor(place / POSITION_BLOCK)
    near = aligned.withColumn(
        "block", F.explode(F.sequence(block(F.col("shift")), block(F.col("shift") + F.col("words") - 1)))
    )
    listed = items.groupBy("item").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "term"))), lambda x: x["term"]).alias("terms"))
    near = near.join(maybe_broadcast(listed, words), "item")
    at = F.col("place") - F.col("shift")
    agreeing = (
        postings.where("term >= 0")
        .select("document", "place", "term", block(F.col("place")).alias("block"))
        .join(near, ["document", "block"])
        .where(at.between(0, F.col("words") - 1) & (F.get("terms", at) == F.col("term")))
    )
    alignment = ["document", "item", "shift", "words"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*alignment).orderBy("place"))
    runs = agreeing.select(*alignment, "place", run.alias("run")).groupBy(*alignment, "run")
    spans = runs.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    long_enough = F.col("last") - F.col("first") + 1 >= F.least(F.col("words"), F.lit(window))
    return spans.where(long_enough).select("document", "item", "first", "last")


@dataclass
class PassageIndex:
    """The benchmark's words by item (named: item, item_id) and their postings in the documents."""

    names: DataFrame
    items: DataFrame
    postings: DataFrame
    words: int


def index_passages(documents: DataFrame, benchmark: DataFrame) -> PassageIndex:
    placed = saved(item_words(benchmark))
    vocabulary = saved(placed.select("word").distinct().select(F.monotonically_increasing_id().alias("term"), "word"))
    items = placed.join(vocabulary, "word").drop("word")
    words = placed.count()
    names = placed.select("item", F.col("item_id").cast("string").alias("item_id")).distinct()
    return PassageIndex(names, items, build_index(documents, vocabulary, words), words)


def find_near_passages(index: PassageIndex, window: int = WINDOW_WORDS) -> DataFrame:
    """Passages of the benchmark that documents have nearly word for word.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one.
    It matches when at least three quarters of its words stand within ``SLOP`` places of
    where they would in a copy; exact copies match too.  Returns doc_id, item_id, first
    and last (places in the document); overlapping matches with an item are one.
    """
    items, postings = index.items, index.postings
    size = F.least(F.col("words"), F.lit(window))
    lacking = F.floor(size / LACKING_SHARE)
    starts = lambda at: F.explode(F.sequence(F.greatest(at - size + 1, F.lit(0)), F.least(at, F.col("words") - size)))
    # A match lacks too few words to lack all of its passage's rarest ones.
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    counted = items.join(frequency, "term", "left").withColumn("start", starts(F.col("at")))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy(F.coalesce("n", F.lit(0)), "at"))
    rarest = counted.withColumn("rank", rank).where(F.col("rank") <= lacking + 1).select("item", "at", "term", "words").distinct()
    shift = (F.col("place") - F.col("at")).alias("shift")
    aligned = postings.join(maybe_broadcast(rarest, index.words), "term").select("document", "item", "words", shift).distinct()

    block = lambda place: F.floor(place / POSITION_BLOCK)
    blocks = F.sequence(block(F.col("shift") - SLOP), block(F.col("shift") + F.col("words") - 1 + SLOP))
    listed = items.groupBy("item").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "term"))), lambda x: x["term"]).alias("terms"))
    near = aligned.withColumn("block", F.explode(blocks)).join(maybe_broadcast(listed, index.words), "item")
    due = F.col("place") - F.col("shift")
    around = F.sequence(F.greatest(due - SLOP, F.lit(0)), F.least(due + SLOP, F.col("words") - 1))
    agreeing = (
        postings.where("term >= 0")
        .select("document", "place", "term", block(F.col("place")).alias("block"))
        .join(near, ["document", "block"])
        .where(due.between(-SLOP, F.col("words") - 1 + SLOP))
        .withColumn("at", F.explode(F.filter(around, lambda at: F.get("terms", at.cast("int")) == F.col("term"))))
        .select("document", "item", "words", "shift", "place", "at")
    )
    passages = agreeing.withColumn("start", starts(F.col("at"))).groupBy("document", "item", "words", "shift", "start")
    found = passages.agg(
        F.least(F.size(F.collect_set("at")), F.size(F.collect_set("place"))).alias("found"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    spans = found.where(F.col("found") >= size - lacking).select("document", "item", "first", "last").distinct()
    order = Window.partitionBy("document", "item").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    merged = apart.withColumn("match", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("document", "item", "match")
    ids = postings.where("term = -1").select("document", "doc_id").distinct()
    return (
        merged.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .join(index.names, "item")
        .join(ids, "document")
        .select("doc_id", "item_id", "first", "last")
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document (doc_id, text) consists of passages of the benchmark (item_id, text).

    A passage is ``window`` consecutive words of an item, or all words of a shorter
    one.  Null, empty and wordless texts match nothing; items without an item_id are
    left out.  Each row of ``documents`` gives one row, repeated doc_ids too: doc_id,
    n_words, n_hit (words inside a passage), n_items, item_ids (the items found,
    sorted as strings), contaminated (at least one word in twenty is hit).
    """
    index = index_passages(documents, benchmark)
    postings = index.postings

    matches = saved(find_matches(index.items, postings, index.words, window))
    places = matches.select("document", F.explode(F.sequence("first", "last")).alias("place")).distinct()
    hits = places.groupBy("document").agg(F.count("*").alias("n_hit"))
    found = matches.join(index.names, "item").groupBy("document").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    # A document's only or last blank entry follows its last word; another one comes before its first.
    sizes = postings.where("term = -1").groupBy("document", "doc_id").agg((F.max("place") - F.count("*") + 1).alias("n_words"))
    joined = sizes.join(hits, "document", "left").join(found, "document", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.greatest(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
