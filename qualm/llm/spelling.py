"""Words that differ from a far more frequent one by a single character.

Every beginning of a word is a node of the trie of all words, and every ending
a node of the trie of the reversed words. With both tries numbered, a word cut
at a place is a pair of integers, and so is a word with one character skipped.
Two words of one length are a replacement apart if they share such a pair with
a character skipped; a word is an insertion away from another if its pair with
a character skipped is a plain cut of the other. The pairs are exact: equal
integers mean equal text, however long the words are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.io import materialize

#: Words that one task numbers at a time, on average.
PART_WORDS = 20_000
#: Distinct words that a task counts before it sends them on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word and n of all runs of Latin letters in ``text``, A-Z read as a-z; short and rare words are left out."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def sent() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                held.update(runs.findall((text.as_py() or "").encode().lower().decode()))  # bytes: only A-Z change
                if len(held) > HELD_WORDS:
                    yield sent()
        yield sent()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _common(a: str, b: str) -> int:
    """Length of the beginning that two words share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _border_nodes(border: str, borders: list[str]) -> list[int]:
    """Numbers of all beginnings of a border word, which words of several parts can share.

    Such a node is named by the first border word below it, so all parts agree.
    """
    out, length = [0] * (len(border) + 1), len(border)
    while length:
        first = bisect_left(borders, border[:length])
        shorter = _common(borders[first - 1], border) if first else 0
        out[shorter + 1 : length + 1] = [-(first << 32 | i) - 1 for i in range(shorter + 1, length + 1)]
        length = shorter
    return out


def trie_nodes(words: list[str], part: int, borders: list[str]) -> Iterator[list[int]]:
    """For each of the sorted ``words`` the number of its trie node at every length, 0 for the root.

    The words are those from border ``part - 1`` to border ``part`` of all
    words; nodes get the same number in every part they occur in.
    """
    edges = [(b, _border_nodes(b, borders)) for b in borders[max(0, part - 1) : part + 1]]
    before, path, count = "", [0], part << 40
    for word in words:
        del path[_common(before, word) + 1 :]
        for border, nodes in edges:
            path += nodes[len(path) : _common(border, word) + 1]
        new = len(word) + 1 - len(path)
        path += range(count + 1, count + new + 1)
        count += new
        before = word
        yield path.copy()


def _numbered(words: DataFrame, column: str, extra: str) -> DataFrame:
    """Add ``place``, a number in the order of the words, and ``nodes``, their trie nodes.

    Words are cut into parts of about ``PART_WORDS`` at border words, a sample
    chosen by hash; the driver sees these alone.
    """
    every = max(1, PART_WORDS)
    borders = sorted(r[0] for r in words.where(F.pmod(F.xxhash64(column), F.lit(every)) == 0).select(column).distinct().collect())
    shared = words.sparkSession.sparkContext.broadcast(borders)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [bisect_right(shared.value, w) for w in batch.column(column).to_pylist()]
            yield batch.append_column("part", pa.array(parts, pa.int64()))

    def number(key: tuple, rows: pa.Table) -> pa.Table:
        part, rows = key[0].as_py(), rows.drop(["part"])
        own = rows.column(column).to_pylist()
        order = sorted(range(len(own)), key=own.__getitem__)
        nodes = list(trie_nodes([own[i] for i in order], part, shared.value))
        place = pa.array(range(part << 32, (part << 32) + len(own)), pa.int64())
        return rows.take(pa.array(order, pa.int64())).append_column("place", place).append_column("nodes", pa.array(nodes, pa.list_(pa.int64())))

    dealt = words.select(column, extra).mapInArrow(deal, f"{column} string, {extra} long, part long")
    return dealt.groupBy("part").applyInArrow(number, f"{column} string, {extra} long, place long, nodes array<long>")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per row of ``words`` (word, n; each word once): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words one inserted, deleted or replaced character
    away. ``form`` is the most frequent of them (ties: first in code-point
    order) if it is at least ``ratio`` (2 or more) times as frequent as the
    word, else null, and ``form_n`` its frequency. ``root`` is the last word
    that following the forms leads to. Null words are left out.
    """
    words = materialize(words.where("word is not null").select("word", "n"), "counted-words")
    ahead = materialize(_numbered(words, "word", "n").select("word", "n", F.col("place").alias("id"), F.col("nodes").alias("begin"), F.split("word", "").alias("letters")), "word-beginnings")
    turned = _numbered(ahead.select(F.reverse("word").alias("turned"), "id"), "turned", "id").select("id", F.col("nodes").alias("end"))

    # A place is one character; of equal characters in a row only the last is skipped for an insertion.
    size = F.length("word")
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.get("begin", i).alias("a"), F.get("end", size - 1 - i).alias("b"), F.when(F.get("letters", i) == F.get("letters", i + 1), 0).otherwise(1).alias("kind")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.get("begin", i).alias("a"), F.get("end", size - i).alias("b"), F.lit(2).alias("kind")))
    pairs = ahead.where(size > 0).join(turned, "id").select("id", "n", F.inline(F.concat(skipped, whole)))

    # Rows of one pair: a word for each character that fits between, and one that has none there.
    together = Window.partitionBy("a", "b")
    own = F.struct("n", (-F.col("id")).alias("order"))
    one = pairs.withColumn("own", own).withColumns({
        "skips": F.count_if(F.col("kind") < 2).over(together),
        "inserts": F.count_if(F.col("kind") == 1).over(together),
        "best": F.max(F.when(F.col("kind") < 2, F.col("own"))).over(together),
        "best_insert": F.max(F.when(F.col("kind") == 1, F.col("own"))).over(together),
        "plain": F.max(F.when(F.col("kind") == 2, F.col("own"))).over(together),
    }).where((F.col("skips") > 1) | (F.col("inserts") > 0) & F.col("plain").isNotNull())
    two = one.withColumn("next", F.max(F.when((F.col("kind") < 2) & (F.col("own") != F.col("best")), F.col("own"))).over(together))
    replaced = F.when(F.col("own") == F.col("best"), F.col("next")).otherwise(F.col("best"))
    insert = F.col("kind") == 1
    near = two.select(
        "id",
        F.when(F.col("kind") == 2, F.col("inserts")).otherwise(F.col("skips") - 1 + F.when(insert & F.col("plain").isNotNull(), 1).otherwise(0)).alias("near"),
        F.when(F.col("kind") == 2, F.col("best_insert")).when(insert, F.greatest(replaced, "plain")).otherwise(replaced).alias("top"),
    ).groupBy("id").agg(F.sum("near").alias("n_near"), F.max("top").alias("top"))
    found = ahead.select("id", "word", "n").join(near, "id", "left")
    is_form = F.col("top.n") >= ratio * F.col("n")
    found = materialize(found.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("top.order")).alias("form_id"), F.when(is_form, F.col("top.n")).alias("form_n"),
    ), "word-forms")

    # A form is more frequent than its word, so chains end; each pass doubles the way that is covered.
    roots = found.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        roots = materialize(roots.select("id", "root_id").join(further, "root_id", "left").select(
            "id", F.coalesce("further", "root_id").alias("root_id"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if not roots.where("moved").head(1):
            break
        roots = roots.drop("moved")
    named = lambda name: found.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    return (
        found.join(roots.select("id", "root_id"), "id", "left").join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
