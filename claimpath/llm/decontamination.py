"""Finds benchmark items inside documents by containment of word shingles.

An item is found in a document that holds at least 75 of 100 of its distinct
five-word shingles, however long the document is.  Whole-set similarity is
useless for that, so the search keeps a MinHash sketch of the items only: the
items are partitioned by size, and each size class keeps its items' smallest
shingle hashes, one more than the misses that the threshold allows.  A document
that contains an item therefore shares at least one hash with its sketch.  The
candidates are then confirmed on the shingles themselves.

Words are separated by space and 0x09-0x0D and compared in lower case.  Items
of fewer than five words are found where a document has all of them in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.functions.joins import sized

SHINGLE = 5
PERCENT = 75
MAX_BROADCAST_ROWS = 500_000


SPLIT = r"split(btrim(lower(text), ' \t\n\u000B\f\r'), '\\s+')"


def _shingles(texts: DataFrame, keys: list[str], value: str, size: int = SHINGLE) -> DataFrame:
    """``keys`` and ``value`` (an expression over words ``w`` from ``i``) per shingle position."""
    split = texts.select(*keys, F.expr(SPLIT).alias("w"))
    places = F.expr(f"sequence(0, size(w) - {size}, 1)")
    # explode_outer keeps the words from being split a second time for a null check.
    rows = split.select(*keys, "w", F.explode_outer(
        F.when(F.size("w") >= size, places)).alias("i"))
    return rows.select(*keys, F.when(F.col("i").isNotNull(), F.expr(value)).alias("shingle"))


_WORDS = ", ".join(f"w[i + {k}]" for k in range(SHINGLE))
HASHED = f"xxhash64({_WORDS})"
EXACT = f"concat_ws(' ', {_WORDS})"


def item_sketches(items: DataFrame) -> DataFrame:
    """``item, shingle``: the smallest shingle hashes of each item, as many as its size class needs."""
    each = _shingles(items, ["item"], HASHED).where("shingle is not null").distinct()
    ranked = each.groupBy("item").agg(F.sort_array(F.collect_set("shingle")).alias("s"))
    largest = F.expr("shiftleft(1L, cast(ceil(log2(size(s))) as int))")       # of the size class
    depth = F.floor(largest * (100 - PERCENT) / 100).cast("int") + 1
    return ranked.select("item", F.explode(F.slice("s", 1, depth)).alias("shingle"))


def _short_items_found(texts: DataFrame, items: DataFrame, shortest: int) -> list[DataFrame]:
    """The documents that hold a whole item, for each item length from ``shortest`` to four words."""
    words = items.select("item", F.expr(SPLIT).alias("w")).where("w[0] <> ''") \
        .select("item", F.size("w").alias("size"), F.array_join("w", " ").alias("shingle")) \
        .where(F.col("size").between(shortest, SHINGLE - 1))
    found = []
    for size, in sorted(words.select("size").distinct().collect()):
        value = f"concat_ws(' ', {', '.join(f'w[i + {k}]' for k in range(size))})"
        wanted = sized(words.where(F.col("size") == size).select("item", "shingle"), MAX_BROADCAST_ROWS)
        found.append(_shingles(texts, ["doc_id"], value, size).join(wanted, "shingle")
                     .select("doc_id", "item.item_id", F.expr("1L").alias("shared"), F.expr("1L").alias("n_shingles")))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id, item_id, shared, n_shingles`` for every item found in a document.

    ``shared`` of the item's ``n_shingles`` distinct shingles occur in the
    document; an item of fewer than five words counts as one shingle, and items
    of fewer than ``shortest`` words are left out.  Null and empty texts on
    either side match nothing, repeated rows count once, and either table may be
    empty.  Other columns are ignored.
    """
    items = benchmark.where("text is not null") \
        .select(F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"), "text").distinct()
    texts = docs.select("doc_id", "text")
    sketches = sized(item_sketches(items), MAX_BROADCAST_ROWS)
    candidates = _shingles(texts, ["doc_id"], HASHED).join(sketches, "shingle") \
        .select("doc_id", "item").distinct().checkpoint()

    wanted = _shingles(items, ["item"], EXACT).where("shingle is not null").distinct()
    sizes = wanted.groupBy("item").agg(F.count("*").alias("n_shingles"))
    suspects = texts.join(sized(candidates.select("doc_id").distinct(), MAX_BROADCAST_ROWS),
                          "doc_id", "left_semi")
    shared = (_shingles(suspects, ["doc_id"], EXACT).join(sized(wanted, MAX_BROADCAST_ROWS), "shingle")
              .distinct().groupBy("doc_id", "item").agg(F.count("*").alias("shared")))
    found = (shared.join(candidates, ["doc_id", "item"], "left_semi").join(sizes, "item")
             .where(100 * F.col("shared") >= PERCENT * F.col("n_shingles"))
             .select("doc_id", "item.item_id", "shared", "n_shingles"))
    for short in _short_items_found(texts, items, shortest):
        found = found.unionByName(short)
    return found.distinct()
