"""Removal of long passages that occur earlier in the corpus, by recompression.

Words are renamed in rounds that look at neighbours only: first runs of one
word, then pairs whose left word falls in one half of the alphabet and whose
right word falls in the other. A name is a hash of what it stands for, so
equal passages get equal names everywhere, without a shared dictionary. After
the last round the names inside a window, but for those near its edges, depend
on the window's words alone: a window can only occur twice if each sequence of
those names does.

1. Count sequences of ``SEQUENCE`` names of the last round (``repeats``).
2. Windows whose inner sequences all occur again are hashed whole and compared
   across the corpus; all but the first occurrence are marked.
3. Words under a marked window are removed.

"Earlier" means a smaller doc_id, or an earlier place in the same document.
Null texts have no words. Null ids come after all others; rows with the same id
and text are one another's equals, so neither counts as earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .repeats import held, repeated
from .words import WHITE_SPACE, Words, alphabet, blocks, mixed, shingles, split_words

#: Words in a window, rounds of pairing, and names in a counted sequence.
WINDOW = 20
ROUNDS = 2
SEQUENCE = 4

_LETTERS = alphabet(WHITE_SPACE, fold_case=False)
_NO_ID = np.iinfo(np.int64).max


def reach(rounds: int) -> int:
    """Words on either side of a word that its name can depend on."""
    return 1 + sum(2**k for k in range(rounds))


def names(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names of the last round and the number of words that each covers."""
    symbols = words.hashes
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    if not len(symbols):
        return symbols, np.zeros(0, np.int64)
    # Runs of one word: their name doesn't tell their length, and they pair with nothing.
    same = np.append(False, (symbols[1:] == symbols[:-1]) & (text[1:] == text[:-1]))
    starts = np.flatnonzero(~same)
    run = np.diff(np.append(starts, len(symbols))) > 1
    symbols, text = symbols[starts], text[starts]
    symbols = np.where(run, mixed(symbols + np.uint64(1)), symbols)
    for k in range(rounds):
        left = (mixed(symbols + np.uint64(2 * k + 3)) & np.uint64(1)).astype(bool)
        pair = np.append(left[:-1] & ~left[1:] & ~run[:-1] & ~run[1:] & (text[1:] == text[:-1]), False)
        symbols = np.where(pair, mixed(symbols * np.uint64(0x9E3779B97F4A7C15) + np.roll(symbols, -1)), symbols)
        keep = ~np.append(False, pair[:-1])
        symbols, text, run, starts = symbols[keep], text[keep], run[keep], starts[keep]
    return symbols, np.diff(np.append(starts, len(words.hashes)))


def sequences(symbols: np.ndarray) -> np.ndarray:
    """A hash for each place where ``SEQUENCE`` names stand in a row."""
    total = np.zeros(max(0, len(symbols) - SEQUENCE + 1), np.uint64)
    for j in range(SEQUENCE):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + symbols[j : j + len(total)])
    return total


def _suspects(data: np.ndarray, offsets: np.ndarray, again: np.ndarray, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that may occur elsewhere, as all sequences of names inside them do: hash, text and start."""
    edge = reach(rounds)
    words = split_words(data, offsets, _LETTERS)
    symbols, covered = names(words, rounds)
    name = np.repeat(np.arange(len(symbols), dtype=np.int32), covered)
    alone = np.append(0, np.cumsum(~held(again, sequences(symbols)), dtype=np.int32))
    del symbols, covered
    counts = np.maximum(words.counts - size + 1, 0)
    row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    start = np.arange(len(row), dtype=np.int32) - np.repeat((np.cumsum(counts) - counts).astype(np.int32), counts)
    at = np.repeat((np.cumsum(words.counts) - words.counts).astype(np.int32), counts) + start
    # Sequences whose names all cover inner words; windows with none stay.
    low, high = name[at + edge], name[at + size - edge - 1] - np.int32(SEQUENCE - 2)
    del name, at
    use = (high <= low) | (alone[np.clip(high, 0, len(alone) - 1)] == alone[np.minimum(low, len(alone) - 1)])
    del low, high, alone
    row, start = row[use], start[use]
    return shingles(words, size, keep_short=False)[0][use], row, start


def _places(found: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """Windows of one block with their hash; those that stood earlier in it as ranges of starts without one."""
    hashes, row, start = found
    # Within the block only the first place of a window can be the first of all.
    order = np.lexsort((start, texts[row], ids[row], hashes))
    hashes, start, row = hashes[order], start[order], row[order]
    del order
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    new |= (ids[row] == ids[row[head]]) & (texts[row] == texts[row[head]]) & (start == start[head])
    # Known repeats leave as ranges of starts, the others with their hash.
    known = np.flatnonzero(~new)
    known = known[np.lexsort((start[known], row[known]))]
    cut = np.append(True, (row[known][1:] != row[known][:-1]) | (np.diff(start[known]) != 1))[: len(known)]
    first = known[cut]
    last = known[np.append(np.flatnonzero(cut)[1:], len(known)) - 1] if len(known) else known
    new = np.flatnonzero(new)
    new = new[np.lexsort((start[new], row[new]))]  # neighbours differ little, which packs well
    place = np.concatenate([first, new])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([np.zeros(len(first), np.uint64), hashes[new]]).view(np.int64),
                     mask=np.arange(len(place)) < len(first)),
            pa.array(ids[row[place]]),
            pa.array(texts[row[place]]),
            pa.array(start[place].astype(np.int32)),
            pa.array(start[np.concatenate([last, new])].astype(np.int32)),
        ],
        names=["hash", "doc_id", "text_hash", "first", "last"],
    )


def repeated_windows(docs: DataFrame, size: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """Places where ``size`` words stand that stood earlier: doc_id, text_hash, first, last (starts, from 0)."""
    least = 2 * reach(rounds) + 1
    if size < least:
        raise ValueError(f"{rounds} rounds need windows of at least {least} words")
    bitmap = repeated(docs, lambda data, offsets: sequences(names(split_words(data, offsets, _LETTERS), rounds)[0]))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = bitmap.value[0]
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            texts = batch.column("text_hash").to_numpy()
            for low, high, data, offsets in blocks(batch.column("text"), 1 << 23):
                yield _places(_suspects(data, offsets, again, size, rounds), ids[low:high], texts[low:high])

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        windows, "hash long, doc_id long, text_hash long, first int, last int"
    )
    # One row for each block and window at most, so no window has many.
    place = F.struct("doc_id", "text_hash", "first")
    spread = F.when(F.col("hash").isNull(), F.xxhash64("doc_id", "first")).otherwise(0)
    marked = found.withColumn("_first", F.min(place).over(Window.partitionBy("hash", spread)))
    return marked.where(F.col("hash").isNull() | (place != F.col("_first"))).select("doc_id", "text_hash", "first", "last")


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the ``kept`` words joined by single spaces."""
    marks = repeated_windows(docs, size).groupBy("doc_id", "text_hash").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last")
    ).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "first", "last")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, last in zip(*(batch.column(c) for c in ("text", "first", "last"))):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                gone = 0
                total = len(words)
                if first.is_valid:
                    change = np.zeros(total + size + 1, np.int64)
                    np.add.at(change, first.values.to_numpy(), 1)
                    np.add.at(change, last.values.to_numpy() + size, -1)
                    keep = np.cumsum(change)[:total] == 0
                    gone = total - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep)]
                rows.append((total, gone, b" ".join(words)))
            total, gone, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = (F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return (
        rows.join(marks, same, "left")
        .select("doc_id", "text", "first", "last")
        .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
    )
