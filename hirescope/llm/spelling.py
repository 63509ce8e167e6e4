"""Words grouped with their likely correct spelling, one edit away.

Every word's edits (one letter deleted or replaced) are generated as hashes and
probed against Bloom filters of the vocabulary, one per word length. Only the
edits that a filter lets through are spelled out and joined to the vocabulary,
which removes the filters' false positives. An inserted letter is the other
word's deleted one, so insertions need no edits of their own.

The filters are broadcast, so their size is bounded: they hold at most
``FILTER_WORDS`` words at once, and a larger vocabulary goes through them in
several slices. Each filter consists of 64-bit blocks; a word sets all its bits
within one block, so a probe reads one number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.shingles import mixed
from hirescope.llm.storage import written_table

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in the broadcast filters at a time: 32 bits each, so 64 MB at most.
FILTER_WORDS = 16_000_000
BITS_SET = 6

# Edits probed at once by a task, so that its memory does not depend on its rows.
EDITS_AT_ONCE = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def letter_runs(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``doc_id, run``: each text's maximal runs of so many letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{least_letters},}}+)"))
    # Where all letters are ASCII, lower() changes just A-Z, and much faster.
    plain = F.octet_length("run") == F.char_length("run")
    return (docs.select("doc_id", F.explode(runs).alias("run"))
            .select("doc_id", F.when(plain, F.lower("run")).otherwise(
                F.translate("run", UPPER, LOWER)).alias("run")))


def vocabulary(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of the one string column of ``words``; null is no word."""
    word = F.col(words.columns[0])
    return (words.select(word.alias("word")).where(F.char_length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and each word's length."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4"),
            np.array([len(w) for w in words], dtype=np.int64))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _BASE), dtype=np.uint64)


def _codes(letters: np.ndarray) -> np.ndarray:
    return mixed(letters.astype(np.uint64) + np.uint64(1))


def _hashes(words: list[str]) -> np.ndarray:
    """One sum per word of letter codes times the power of their place."""
    letters, lengths = _letters(words)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return np.add.reduceat(_codes(letters) * _powers(lengths.max())[place], first)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a word sets within its block."""
    mask = np.zeros_like(hashes)
    for k in range(BITS_SET):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return mask


def _block(hashes: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    """The block of each word in a filter of so many blocks."""
    return ((hashes >> np.uint64(36)) % np.asarray(blocks, np.uint64)).astype(np.int64)


def filters_of(words: DataFrame, slices: int, part: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter per word length, over one of ``slices`` parts of the words.

    Tasks turn words into blocks and bits, Spark combines them per block, and the
    driver gets the finished blocks: two words a block, ``FILTER_WORDS`` at most.
    """
    sizes = {r.length: max(1, r.n // (2 * slices)) for r in words.groupBy(
        F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for w in batch.column(0).to_pylist() if w]
            if not found:
                continue
            hashes = mixed(_hashes(found))
            mine = hashes % np.uint64(slices) == part
            length = np.array([len(w) for w in found])
            block = _block(hashes, [sizes[n] for n in length.tolist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(length[mine].astype(np.int32)), pa.array(block[mine]),
                 pa.array(_bits(hashes[mine]).view(np.int64))], ["length", "block", "bits"])

    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    packed = (words.select("word").mapInArrow(blocks, "length int, block long, bits long")
              .groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))).toArrow()
    length, block, bits = (packed.column(i).to_numpy() for i in range(3))
    for size in filters:
        of = length == size
        filters[size][block[of]] = bits[of].view(np.uint64)
    return filters


def _probed(words: list[str], filters: dict[int, np.ndarray], alphabet: np.ndarray, slices: int,
            part: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``word index, place, letter`` of edits that may be words; letter 0 deletes.

    ``words`` have one length. Of equal neighbours only the first is deleted, and a
    letter is replaced by later ones only, so each pair of words is found once.
    """
    length = len(words[0])
    letters = _letters(words)[0].reshape(len(words), length)
    powers = _powers(length)
    terms = _codes(letters) * powers
    whole = terms.sum(axis=1, dtype=np.uint64)

    def passing(hashes: np.ndarray, size: int) -> np.ndarray:
        table = filters.get(size)
        if table is None:
            return np.zeros(hashes.shape, dtype=bool)
        hashes = mixed(hashes)
        blocks = table[_block(hashes, len(table))]
        found = (blocks >> (hashes & np.uint64(63))) & np.uint64(1) == 1
        bits = _bits(hashes[found])  # most edits fail the first bit already
        found[found] = ((blocks[found] & bits) == bits) & (
            hashes[found] % np.uint64(slices) == part)
        return found

    after = whole[:, None] - np.cumsum(terms, axis=1, dtype=np.uint64)
    deleted = after * _INVERSE + (whole[:, None] - after - terms)
    new = np.ones(letters.shape, dtype=bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    word, place = np.nonzero(passing(deleted, length - 1) & new)
    yield word, place, np.zeros(len(word), np.uint32)
    codes = _codes(alphabet)
    for place in range(length):
        replaced = (whole - terms[:, place])[:, None] + codes * powers[place]
        word, letter = np.nonzero(passing(replaced, length)
                                  & (alphabet > letters[:, place, None]))
        yield word, np.full(len(word), place), alphabet[letter]


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: both orders of every two words one edit apart.

    ``words`` is a stored table of distinct ``word`` and ``n``.
    """
    spark = words.sparkSession
    slices = 1 + words.count() // FILTER_WORDS
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(
        F.split("word", ""))).alias("letter")).where("letter <> ''").distinct().collect()),
        dtype=np.uint32)
    # A word has hundreds of edits: small as the table is, every core gets its share.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = words.select("word", "n").repartition(tasks, "word")
    found = None
    for part in range(slices):
        shared = spark.sparkContext.broadcast(filters_of(words, slices, part))

        def edits(batches: Iterator[pa.RecordBatch], part=part, shared=shared):
            at_once = max(1, EDITS_AT_ONCE // max(1, len(alphabet)))
            for batch in batches:
                columns = batch.to_pydict()
                by_length: dict[int, list[int]] = {}
                for i, word in enumerate(columns["word"]):
                    by_length.setdefault(len(word), []).append(i)
                for rows in by_length.values():
                    for start in range(0, len(rows), at_once):
                        own = rows[start:start + at_once]
                        said = [columns["word"][i] for i in own]
                        for word, place, letter in _probed(said, shared.value, alphabet, slices,
                                                           part):
                            near = [said[w][:p] + (chr(c) if c else "") + said[w][p + 1:]
                                    for w, p, c in zip(word.tolist(), place.tolist(),
                                                       letter.tolist())]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([said[w] for w in word.tolist()], pa.string()),
                                 pa.array([columns["n"][own[w]] for w in word.tolist()],
                                          pa.int64()),
                                 pa.array(near, pa.string())], ["word", "n", "near"])

        probed = spread.mapInArrow(edits, "word string, n long, near string")
        found = probed if found is None else found.union(probed)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = written_table(found.join(known, "near").select("word", "n", "near", "near_n"),
                          "spelling-pairs")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each row of ``words`` (``word, n``).

    Words are near if one inserted, deleted or replaced letter tells them apart.
    ``form`` is the near word found most often (ties: the smallest by code
    point) if that is at least ``factor`` (over 1) times as often as the word,
    else null. ``root`` follows forms to the last; the word itself if it has none.
    ``words`` must be distinct, not null and not empty; an empty table stays empty.
    """
    words = written_table(words.select("word", F.col("n").cast("long").alias("n")),
                          "spelling-words")
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_best"))
    often = -F.col("_best.col1") >= F.col("n") * factor
    found = written_table(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, F.col("_best.near")).alias("form"),
            F.when(often, -F.col("_best.col1")).alias("form_n")), "spelling-forms")
    # Each form is factor times as frequent as its word, so chains are short, and
    # following each known end by its own known end halves them every time.
    ends = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = written_table(ends.join(further, "root", "left"), "spelling-roots")
        more = ends.where("_next is not null").limit(1).count()
        ends = ends.select("word", F.coalesce("_next", "root").alias("root"))
        if not more:
            break
    return (found.join(ends, "word", "left")
            .select("word", "n", "n_near", "form", "form_n",
                    F.coalesce("root", "word").alias("root")))
